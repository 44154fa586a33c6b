"""Building small sheets for tests."""

from vivarium.sources.tables import SHEET_COLUMNS, SHEET_SCHEMA


def sheet(spark, rows):
    """A colony sheet from dicts keyed by column name (missing cells are null)."""
    data = [tuple([r.get("sheet_row", i)] + [r.get(c) for c in SHEET_COLUMNS]) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, SHEET_SCHEMA)


def plan_text(df, mode: str = "formatted") -> str:
    """The text ``DataFrame.explain`` prints."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()
