"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in both directions and gives every byte a probability for each
language; a document's probabilities are the mean over all of its bytes.  It is trained here, in
numpy, by backpropagation through time on short passages of labelled documents.  Texts are read
whole, in segments of fixed length that many rows share in one matrix step."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vivarium.llm.words import free_name

SEGMENT = 64  # bytes read from a fresh state
UNITS = 8  # per direction
STEPS = 160
BATCH = 192
SAMPLE_ROWS = 600  # labelled documents per language to learn from
SAMPLE_CHARS = 1500  # of each of them, from a place that differs by document
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteTagger:
    """Two gated recurrent layers over bytes, forward and backward, with one output layer.

    Parameters carry the direction in front: ``inputs`` (2, 256, 3 units), ``state`` (2, units,
    3 units), ``out`` (2, units, labels) and ``bias`` (labels).  The three gate blocks are update,
    reset and candidate."""

    def __init__(self, labels: list[str], units: int = UNITS, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.labels, self.units = labels, units
        shapes = {"inputs": (2, 256, 3 * units), "state": (2, units, 3 * units), "out": (2, units, len(labels))}
        self.weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
        self.weights["bias"] = np.zeros(len(labels), np.float32)

    def _scan(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States (2, length, rows, units) of both directions for ``data`` (rows, length)."""
        u, w = self.units, self.weights
        length = data.shape[1]
        states = np.empty((2, length, len(data), u), np.float32)
        h = np.zeros((2, len(data), u), np.float32)
        for t in range(length):
            gates = np.stack([w["inputs"][0][data[:, t]], w["inputs"][1][data[:, -1 - t]]])
            inner = h @ w["state"]
            zr = _sigmoid(gates[..., : 2 * u] + inner[..., : 2 * u])
            z, r = zr[..., :u], zr[..., u:]
            n = np.tanh(gates[..., 2 * u :] + r * inner[..., 2 * u :])
            if trace is not None:
                trace.append((h, z, r, n, inner[..., 2 * u :]))
            h = n + z * (h - n)
            states[0, t], states[1, length - 1 - t] = h
        return states

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        logits = states[0] @ self.weights["out"][0] + states[1] @ self.weights["out"][1] + self.weights["bias"]
        np.exp(logits, out=logits)  # states lie in -1 to 1, so this stays small
        return logits / (logits @ np.ones(logits.shape[-1], logits.dtype))[..., None]

    def tag(self, data: np.ndarray) -> np.ndarray:
        """Label probabilities (length, rows, labels) of every byte of ``data`` (rows, length)."""
        return self._probabilities(self._scan(data))

    def gradients(self, data: np.ndarray, target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all bytes of ``data``, whose rows have the labels ``target``, and its gradient."""
        u, w, (rows, length) = self.units, self.weights, data.shape
        trace: list = []
        states = self._scan(data, trace)
        p = self._probabilities(states)
        loss = -np.log(p[:, np.arange(rows), target] + 1e-9).mean()
        p[:, np.arange(rows), target] -= 1
        p /= p.shape[0] * rows
        flat = p.reshape(-1, p.shape[-1])
        grad = {"bias": flat.sum(0), "state": np.zeros_like(w["state"]), "inputs": np.zeros_like(w["inputs"])}
        grad["out"] = np.stack([states[d].reshape(-1, u).T @ flat for d in (0, 1)])
        into = np.stack([p @ w["out"][0].T, (p @ w["out"][1].T)[::-1]])  # in the order each direction reads
        gates = np.empty((2, length, rows, 3 * u), np.float32)
        dh = np.zeros((2, rows, u), np.float32)
        back = w["state"].transpose(0, 2, 1)
        for t in range(length - 1, -1, -1):
            h, z, r, n, inner = trace[t]
            dh = dh + into[:, t]
            dn = dh * (1 - z) * (1 - n * n)
            dz = dh * (h - n) * z * (1 - z)
            dr = dn * inner * r * (1 - r)
            gates[:, t] = np.concatenate([dz, dr, dn], axis=-1)
            inside = np.concatenate([dz, dr, dn * r], axis=-1)
            grad["state"] += h.transpose(0, 2, 1) @ inside
            dh = dh * z + inside @ back
        for d, order in enumerate((data.T, data.T[::-1])):
            hot = np.zeros((length * rows, 256), np.float32)
            hot[np.arange(length * rows), order.reshape(-1)] = 1
            grad["inputs"][d] = hot.T @ gates[d].reshape(-1, 3 * u)
        return float(loss), grad

    def fit(self, texts: list[bytes], target: np.ndarray, steps: int = STEPS, seed: int = 0) -> ByteTagger:
        """Train on random segments of ``texts``, the labels drawn equally often."""
        rng = np.random.default_rng(seed)
        of = [np.flatnonzero(target == k) for k in range(len(self.labels))]
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            label = rng.integers(0, len(self.labels), BATCH)
            data = np.zeros((BATCH, SEGMENT), np.uint8)
            for row, k in enumerate(label):
                text = texts[rng.choice(of[k])]
                at = rng.integers(0, max(1, len(text) - SEGMENT // 2))
                piece = text[at : at + SEGMENT]
                data[row, : len(piece)] = np.frombuffer(piece, np.uint8)
            _, grad = self.gradients(data, label)
            rate = 0.02 * min(1, 2 * (1 - step / (steps + 1))) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for k, g in grad.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                self.weights[k] -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
        return self

    def document_probabilities(self, column: pa.Array, rows: int = 2048) -> np.ndarray:
        """Mean label probabilities over all bytes of each text (documents, labels); zeros if empty."""
        texts = pc.cast(pc.fill_null(column, ""), pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        size = np.diff(offsets)
        count = -(-size // SEGMENT)
        doc = np.repeat(np.arange(len(size)), count)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * SEGMENT + offsets[:-1][doc]
        total = np.zeros((len(size), len(self.labels)))
        for at in range(0, len(doc), rows):
            d, s = doc[at : at + rows], start[at : at + rows]
            place = s[:, None] + np.arange(SEGMENT)
            inside = place < offsets[1:][d][:, None]
            segment = np.where(inside, data[np.minimum(place, len(data) - 1)], 0)
            np.add.at(total, d, np.einsum("trk,rt->rk", self.tag(segment), inside.astype(np.float32)))
        return total / np.maximum(size, 1)[:, None]


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", seed: int = 0) -> ByteTagger:
    """Train on at most about ``SAMPLE_ROWS`` documents of each language, drawn by a hash of the text.
    Rows with a null language or without text are not used."""
    docs = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, SAMPLE_ROWS / count).otherwise(share)
    start = 1 + F.floor(draw * 7919 * F.length("text")) % F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))
    sample = docs.where(draw < share).select("lang", F.substr("text", start, F.lit(SAMPLE_CHARS)).alias("text"))
    rows = sorted(sample.limit(2 * SAMPLE_ROWS * max(1, len(counts))).collect())
    labels = sorted({r["lang"] for r in rows}) or [UNKNOWN]
    tagger = ByteTagger(labels, seed=seed)
    if len(labels) > 1:
        tagger.fit([r["text"].encode() for r in rows], np.array([labels.index(r["lang"]) for r in rows]), seed=seed)
    return tagger


def predict_languages(docs: DataFrame, tagger: ByteTagger, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, from the whole text alone.

    A null text, or one without any letter, is ``und`` with score 0.  Columns of those names are
    replaced; all others, and repeated rows, stay as they are."""
    docs = docs.drop("lang_pred", "score")
    letters = free_name(docs.columns, "letters")
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    docs = docs.withColumn(letters, F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    column = docs.columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = shared.value.document_probabilities(batch[column])
            best = pa.array([shared.value.labels[k] for k in p.argmax(axis=1)], pa.string())
            score = pa.array(np.clip(p.max(axis=1), 0, 1), pa.float64())
            known = batch[letters]
            yield pa.record_batch(
                [*batch.columns[:-1], pc.if_else(known, best, UNKNOWN), pc.if_else(known, score, 0.0)],
                [*batch.schema.names[:-1], "lang_pred", "score"],
            )

    return docs.mapInArrow(predict, schema)
