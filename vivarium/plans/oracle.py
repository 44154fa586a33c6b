"""DuckDB SQL stating what each query returns, used to test the Spark plans.

Each constant is one SELECT over the raw tables registered as views under
their own names (colony_sheet, colony_archive, status_updates, manifest_files,
plate_sheets, well_positions).  The SQL is written from the query definitions
and shares only small text fragments (date formats, tag rules), so that it is
an independent statement of each result.  Approximate queries have no entry.
"""

from __future__ import annotations

SHEET_COLUMNS = [
    "tag", "cage", "ear", "sex", "color", "name", "genotype", "dob", "dod",
    "father", "mother", "lineage", "plate", "genotyping_library", "notes", "notebook_info",
]
_SHEET = ", ".join(SHEET_COLUMNS)

# English month abbreviations, January first, for the 'MMM d, yyyy' date format.
_MONTHS = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"

# Lineage folding rules in order (key contained in the lower-cased value: replacement).
_LINEAGE_RULES = [("ins", "ins14#1"), ("pb3", "1702PB#3"), ("pb5", "PB#5"), ("pbf", "PBF#2")]

_DEAD = "sperm|Diss|f.d.|mia."
_TAG_TEXT_TAGS = "('1600', '1625', '2000', '123456')"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _tag_clean(x: str) -> str:
    return f"nullif(regexp_replace({_strip(x)}, '[^0-9]', '', 'g'), '')"


def _date(t: str) -> str:
    """Date denoted by the (already trimmed) text t, else NULL."""
    f1 = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    f2 = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    f3 = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
    f4 = "^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})$"
    f5 = "^([A-Za-z]{3}) ([0-9]{1,2}), ([0-9]{4})$"

    def g(p, i):
        return f"try_cast(regexp_extract({t}, '{p}', {i}) AS INTEGER)"

    month5 = f"list_position({_MONTHS}, lower(regexp_extract({t}, '{f5}', 1)))"
    return f"""(CASE
        WHEN regexp_matches({t}, '{f1}') THEN try(make_date({g(f1, 1)}, {g(f1, 2)}, {g(f1, 3)}))
        WHEN regexp_matches({t}, '{f2}') THEN try(make_date({g(f2, 3)}, {g(f2, 1)}, {g(f2, 2)}))
        WHEN regexp_matches({t}, '{f3}') THEN try(make_date(2000 + {g(f3, 3)}, {g(f3, 1)}, {g(f3, 2)}))
        WHEN regexp_matches({t}, '{f4}') THEN try(make_date({g(f4, 1)}, {g(f4, 2)}, {g(f4, 3)}))
        WHEN regexp_matches({t}, '{f5}') THEN try(make_date({g(f5, 3)}, {month5}, {g(f5, 2)}))
    END)"""


def _remap(x: str) -> str:
    out = x
    for key, repl in _LINEAGE_RULES:
        out = f"(CASE WHEN contains(lower({out}), '{key}') THEN '{repl}' ELSE {out} END)"
    return out


def _num(p: str, signed: bool = False) -> str:
    shape = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)" if signed else "[0-9]+(\\.[0-9]*)?|\\.[0-9]+"
    return f"(CASE WHEN regexp_full_match({p}, '{shape}') THEN try_cast({p} AS DOUBLE) END)"


def _geno(g: str = "genotype") -> str:
    pieces = f"regexp_split_to_array({g}, '\\w,')"
    e, i, s = _num(f"{pieces}[1]"), _num(f"{pieces}[2]"), _num(f"{pieces}[3]")
    ina = f"try_cast(nullif(regexp_extract({pieces}[4], '[0-9]+'), '') AS DOUBLE)"
    score = _num(f"string_split({g}, ':')[2]", signed=True)
    return f"""{e} AS e_num, {i} AS i_num, {s} AS s_num, {ina} AS ina_num,
        coalesce({e}, 0) + coalesce({i}, 0) + coalesce({s}, 0) + coalesce({ina}, 0) AS summed_hgrnas,
        coalesce({e}, 0) + coalesce({i}, 0) + coalesce({s}, 0) AS summed_hgrnas_active,
        {e} + {i} AS early_and_mid_ct, {score} AS mutation_score"""


def _parsed(src: str, name: str) -> str:
    """CTEs ``name`` = every row of ``src`` with tag, date, status and plate columns."""
    rest = "(CASE WHEN strpos(plate, '-') > 0 THEN substr(plate, strpos(plate, '-') + 1) END)"
    well = "([a-zA-Z]+)([^a-zA-Z]+)"
    return f"""{name}_a AS (
    SELECT *, {_tag_clean('tag')} AS tag_clean, {_strip('dob')} AS _dob_t,
           coalesce(lower({_strip('dod')}), '-') AS status, {rest} AS _rest,
           split_part(plate, '-', 1) AS plate_id
    FROM {src}),
{name}_b AS (
    SELECT *, {_date('_dob_t')} AS dob_clean, {_date('status')} AS parsed_dod,
           CASE WHEN regexp_matches(_rest, '{well}') THEN regexp_extract(_rest, '{well}', 1) END AS well_row,
           CASE WHEN regexp_matches(_rest, '{well}') THEN regexp_extract(_rest, '{well}', 2) END AS well_column
    FROM {name}_a),
{name} AS (
    SELECT *, (parsed_dod IS NOT NULL OR regexp_matches(status, '{_DEAD}')) AS dead,
           contains(status, 'transfer') AS transferred, starts_with(status, 'disp') AS dispensable,
           well_row || ltrim(well_column, '0') AS position
    FROM {name}_b)"""


def _living(src: str = "colony_sheet") -> str:
    """CTEs ``sheet`` (parsed rows) and ``living`` (not dead, caged, with cage metrics)."""
    return f"""{_parsed(src, 'sheet')},
live0 AS (SELECT * FROM sheet WHERE NOT dead AND cage IS NOT NULL),
cage_totals AS (
    SELECT cage, count(*) AS cage_size, count(*) FILTER (WHERE dispensable) AS disp_count
    FROM live0 GROUP BY cage),
living AS (
    SELECT l.*, '''' || l.ear AS ear_q, c.cage_size, c.disp_count, c.disp_count / c.cage_size AS disp_percent,
           {_geno()}
    FROM live0 l JOIN cage_totals c USING (cage))"""


def _first_seen(src: str, keys: list, value: str, out: str, order: str = "sheet_row") -> str:
    k = ", ".join(keys)
    return (
        f"(SELECT {k}, list(v ORDER BY o) AS {out} FROM "
        f"(SELECT {k}, {value} AS v, min({order}) AS o FROM {src} GROUP BY {k}, {value}) GROUP BY {k})"
    )


def _slots_cte() -> str:
    """CTE ``slots``: one row per breeder slot of every manifest line."""
    return f"""m_lines AS (
    SELECT file_id, path, string_split_regex(body, '\\r?\\n') AS lines FROM manifest_files),
m_head AS (
    SELECT *, list_filter(range(1, len(lines) + 1), lambda i: NOT starts_with(lines[i], '#'))[1] AS h
    FROM m_lines),
m_cols AS (
    SELECT *, list_transform(string_split(lines[h], chr(9)), lambda c: {_strip('c')}) AS header FROM m_head),
m_rows AS (
    SELECT file_id, path, header, i AS line_no, string_split(lines[i], chr(9)) AS cells
    FROM m_cols, unnest(range(h + 1, len(lines) + 1)) AS u(i)),
m_groups AS (
    SELECT * FROM m_rows
    WHERE NOT list_bool_and(list_transform(cells, lambda c: {_strip('c')} = ''))),
m_seg AS (
    SELECT *, CASE WHEN contains(path, 'Breedings/')
              THEN regexp_extract(path, 'Breedings/([^/]*?)(?:/|_cage|$)', 1) END AS seg,
           regexp_extract(path, '[^/]*$', 0) AS file_name
    FROM m_groups),
slots AS (
    SELECT file_id, line_no::BIGINT AS line_no, s.slot,
           nullif(trim({_strip('cells[nullif(list_position(header, s.slot), 0)]')}, 't'), '') AS tag,
           split_part(seg, '-', 1) AS path_lineage,
           CASE WHEN strpos(seg, '-') > 0 THEN substr(seg, strpos(seg, '-') + 1) END AS path_date,
           path AS source_path,
           (CASE WHEN contains(file_name, 'compositions1') THEN 1
                 WHEN contains(file_name, 'compositions2') THEN 2 END)::INTEGER AS tier
    FROM m_seg, (VALUES ('Male'), ('Female1'), ('Female2')) AS s(slot))"""


# ---------------------------------------------------------------- row parsers

STATUS_PARSE = f"""WITH {_parsed('colony_sheet', 'sheet')}
SELECT sheet_row, status, parsed_dod, dead, transferred, dispensable FROM sheet"""

BIRTH_DATE_PARSE = f"""WITH {_parsed('colony_sheet', 'sheet')}
SELECT sheet_row, dob_clean FROM sheet"""

TAG_NORMALIZATION = f"""SELECT sheet_row, {_tag_clean('tag')} AS tag_clean,
    CASE WHEN regexp_full_match({_strip('tag')}, '[0-9]+') THEN 't' || {_strip('tag')} ELSE tag END AS tag_label,
    trim(tag, 't') AS tag_stripped
FROM colony_sheet"""

PLATE_POSITION_PARSE = f"""WITH {_parsed('colony_sheet', 'sheet')}
SELECT sheet_row, plate_id, well_row, well_column, position FROM sheet"""

GENOTYPE_COUNTS = f"""SELECT sheet_row, {_geno()} FROM colony_sheet"""

LINEAGE_REMAP = f"""SELECT sheet_row, lineage, {_remap('lineage')} AS lineage_canonical FROM colony_sheet"""

# ------------------------------------------------------------ cleaned colony

LIVE_COLONY_CLEAN = f"""WITH {_living()}
SELECT sheet_row, tag, tag_clean, cage, sex, lineage, color, ear_q AS ear, status, dob_clean,
       plate_id, well_row, well_column, position, cage_size, disp_count, disp_percent
FROM living"""

CAGE_DISP_STATS = f"""WITH {_living()}
SELECT sheet_row, cage, cage_size, disp_count, disp_percent FROM living"""

_ALL_NULL = " AND ".join(f"{c} IS NULL" for c in SHEET_COLUMNS)

COLONY_FILE_IMPORT = f"""WITH imp0 AS (
    SELECT sheet_row, tag, coalesce(cage, 'not included yet') AS cage, coalesce(sex, 'temp') AS sex,
           coalesce(lineage, 'NA') AS lineage, ear, plate, dob, dod
    FROM colony_sheet WHERE NOT ({_ALL_NULL})),
{_parsed('imp0', 'imp')},
totals AS (SELECT cage, count(*) AS cage_size, count(*) FILTER (WHERE dispensable) AS disp_count FROM imp GROUP BY cage)
SELECT sheet_row, tag, tag_clean, cage, sex, lineage, '''' || ear AS ear, status, parsed_dod, dob_clean,
       plate_id, well_row, well_column, position, cage_size, disp_count, disp_count / cage_size AS disp_percent
FROM imp JOIN totals USING (cage)
WHERE NOT transferred"""

COLONY_STATS = f"""WITH {_parsed('colony_sheet', 'sheet')}
SELECT count(*)::BIGINT AS n_mice,
       (count(DISTINCT cage) + coalesce(max(CASE WHEN cage IS NULL THEN 1 ELSE 0 END), 0))::BIGINT AS n_cages,
       (count(DISTINCT cage) + coalesce(max(CASE WHEN cage IS NULL THEN 1 ELSE 0 END), 0)) >= 200 AS alert
FROM sheet WHERE NOT dead"""

# ------------------------------------------------------------------- reports


def _cage_report(living_src: str) -> str:
    lists = [("sex", "sexes"), ("status", "statuses"), ("tag", "tags"), ("color", "colors"),
             ("ear_q", "ears"), ("lineage", "lineages"), ("dob_clean", "dobs")]
    joins = "\n".join(f"JOIN {_first_seen('living', ['cage'], v, o)} USING (cage)" for v, o in lists)
    return f"""base AS (
    SELECT cage, count(*)::BIGINT AS cage_size, max(disp_count)::DOUBLE AS disp_count, max(disp_percent) AS disp_percent
    FROM living GROUP BY cage)
SELECT cage, cage_size, disp_count, disp_percent, sexes, statuses, tags, colors, ears, lineages, dobs,
       row_number() OVER (ORDER BY disp_percent DESC, cage ASC) AS report_order
FROM base
{joins}"""


CAGE_CONSOLIDATION_REPORT = f"""WITH {_living()},
{_cage_report('living')}"""

FEMALE_CONSOLIDATION = f"""WITH {_living()},
fem AS (
    SELECT sheet_row, cage, status, cage_size, disp_percent, coalesce(tag, '-') AS tag,
           coalesce(color, '-') AS color, coalesce(ear_q, '-') AS ear, coalesce(lineage, '-') AS lineage
    FROM living WHERE sex = 'F' AND disp_percent > 0 AND disp_percent < 1),
base AS (
    SELECT cage, status, count(*) AS grp_size, avg(cage_size) AS cage_size, avg(disp_percent) AS disp_percent
    FROM fem GROUP BY cage, status)
SELECT cage, status, grp_size, cage_size, disp_percent, tags, colors, ears, lineages
FROM base
JOIN {_first_seen('fem', ['cage', 'status'], 'tag', 'tags')} USING (cage, status)
JOIN {_first_seen('fem', ['cage', 'status'], 'color', 'colors')} USING (cage, status)
JOIN {_first_seen('fem', ['cage', 'status'], 'ear', 'ears')} USING (cage, status)
JOIN {_first_seen('fem', ['cage', 'status'], 'lineage', 'lineages')} USING (cage, status)"""

CAGE_STATUS_COUNTS = f"""WITH {_living()}
SELECT cage, status, count(*) AS n_animals FROM living GROUP BY cage, status"""

LINEAGE_SEX_CENSUS = f"""WITH {_living()}
SELECT lineage, sex, count(*) AS n_animals FROM living
WHERE lineage IS NOT NULL AND sex IS NOT NULL GROUP BY lineage, sex"""

COLUMN_FILL_COUNTS = "SELECT lineage, count(*) AS n_rows, " + ", ".join(
    f"count({c}) AS n_{c}" for c in SHEET_COLUMNS
) + " FROM colony_sheet WHERE lineage IS NOT NULL GROUP BY lineage"

LINEAGE_SPELLINGS = """SELECT lineage, first_sheet_row, n_rows, row_number() OVER (ORDER BY first_sheet_row) AS first_seen
FROM (SELECT lineage, min(sheet_row) AS first_sheet_row, count(*) AS n_rows FROM colony_sheet GROUP BY lineage)"""

EUTHANASIA_SHEET = f"""WITH {_living()},
e AS (SELECT sheet_row, cage, status, coalesce(tag, '-') AS tag, coalesce(lineage, '-') AS lineage FROM living)
SELECT cage, status, tags, lineages
FROM {_first_seen('e', ['cage', 'status'], 'tag', 'tags')}
JOIN {_first_seen('e', ['cage', 'status'], 'lineage', 'lineages')} USING (cage, status)"""

BREEDER_CAGE_ROSTER = f"""WITH {_living()},
b AS (SELECT * FROM living WHERE contains(status, 'breeder')),
base AS (SELECT cage, count(*) AS n_animals, avg(summed_hgrnas_active) AS mean_active FROM b GROUP BY cage)
SELECT cage, n_animals, mean_active, sexes, tags, lineages FROM base
JOIN {_first_seen('b', ['cage'], 'sex', 'sexes')} USING (cage)
JOIN {_first_seen('b', ['cage'], 'tag', 'tags')} USING (cage)
JOIN {_first_seen('b', ['cage'], 'lineage', 'lineages')} USING (cage)"""

STATUS_ROLLUP = f"""WITH {_living()},
base AS (SELECT status, count(*) AS n_rows, count(DISTINCT cage) AS n_cages, count(DISTINCT tag) AS n_tags
         FROM living GROUP BY status)
SELECT status, n_rows, n_cages, n_tags, lineages FROM base
JOIN {_first_seen('living', ['status'], 'lineage', 'lineages')} USING (status)"""

TRANSFER_REPORT = f"""WITH {_living()},
t AS (SELECT * FROM living WHERE contains(status, 'transfer') OR contains(status, 'site_')),
base AS (SELECT status, count(DISTINCT cage) AS n_cages, count(DISTINCT tag) AS n_tags FROM t GROUP BY status)
SELECT status, n_cages, cages, n_tags, list_filter(tags, lambda x: x IS NOT NULL) AS tags, lineages FROM base
JOIN {_first_seen('t', ['status'], 'cage', 'cages')} USING (status)
JOIN {_first_seen('t', ['status'], 'tag', 'tags')} USING (status)
JOIN {_first_seen('t', ['status'], 'lineage', 'lineages')} USING (status)"""

FEMALE_AVAILABILITY = f"""WITH {_living()},
f AS (SELECT * FROM living
      WHERE sex = 'F' AND dob_clean > DATE '2021-06-01' AND NOT contains(status, 'breeder') AND lineage IS NOT NULL),
base AS (SELECT lineage, count(tag) AS n_tags, min(dob_clean) AS first_dob, max(dob_clean) AS last_dob FROM f GROUP BY lineage),
ft AS (SELECT lineage, tag, dob_clean, sheet_row,
              row_number() OVER (PARTITION BY lineage, tag ORDER BY dob_clean DESC, sheet_row) AS k FROM f),
fs AS (SELECT lineage, status, dob_clean, sheet_row,
              row_number() OVER (PARTITION BY lineage, status ORDER BY dob_clean DESC, sheet_row) AS k FROM f),
tl AS (SELECT lineage, list(tag ORDER BY dob_clean DESC, sheet_row) AS tags FROM ft WHERE k = 1 GROUP BY lineage),
sl AS (SELECT lineage, list(status ORDER BY dob_clean DESC, sheet_row) AS statuses FROM fs WHERE k = 1 GROUP BY lineage)
SELECT lineage, n_tags, first_dob, last_dob, tags, statuses FROM base JOIN tl USING (lineage) JOIN sl USING (lineage)"""

TRANSGENE_SUMMARY = f"""WITH {_living()},
g AS (SELECT sheet_row, dob_clean, coalesce(sex, '-') AS sex, status, coalesce(tag, '-') AS tag,
             coalesce(cage, '-') AS cage, coalesce(genotype, '-') AS geno FROM living WHERE contains(lineage, 'fCas9')),
t AS (SELECT *, CASE WHEN strpos(geno, ',') > 0 THEN substr(geno, 1, strpos(geno, ',') - 1) ELSE geno END AS fcas,
             CASE WHEN strpos(geno, ',') > 0 THEN substr(geno, strpos(geno, ',') + 1) ELSE '-' END AS transgene
      FROM g),
base AS (SELECT sex, status, fcas, transgene, count(*) AS n_animals, min(dob_clean) AS first_dob, max(dob_clean) AS last_dob
         FROM t GROUP BY ALL)
SELECT sex, status, fcas, transgene, n_animals, tags, cages, first_dob, last_dob FROM base
JOIN {_first_seen('t', ['sex', 'status', 'fcas', 'transgene'], 'tag', 'tags')} USING (sex, status, fcas, transgene)
JOIN {_first_seen('t', ['sex', 'status', 'fcas', 'transgene'], 'cage', 'cages')} USING (sex, status, fcas, transgene)"""

GENOTYPING_BACKLOG = f"""WITH {_living()},
b AS (SELECT sheet_row, cage, coalesce(lineage, 'x') AS lineage, coalesce(tag, 'x') AS tag, coalesce(name, 'x') AS name
      FROM living WHERE genotype IS NULL AND status <> 'dispensible'),
base AS (SELECT lineage, cage, count(*) AS n_animals FROM b GROUP BY lineage, cage)
SELECT lineage, cage, n_animals, tags, names FROM base
JOIN {_first_seen('b', ['lineage', 'cage'], 'tag', 'tags')} USING (lineage, cage)
JOIN {_first_seen('b', ['lineage', 'cage'], 'name', 'names')} USING (lineage, cage)"""

COHORT_SUMMARY = f"""WITH {_living()}
SELECT lineage, status, sex, count(*) AS n_animals, min(dob_clean) AS first_dob, max(dob_clean) AS last_dob
FROM living
WHERE lineage IS NOT NULL AND (
    (sex = 'F' AND dob_clean BETWEEN DATE '2026-12-01' - INTERVAL (28 * 7) DAY AND DATE '2026-12-01')
 OR (sex = 'M' AND dob_clean BETWEEN DATE '2026-12-01' - INTERVAL (40 * 7) DAY AND DATE '2026-12-01'))
GROUP BY lineage, status, sex"""

GENOTYPE_COUNT_MAXIMA = f"""WITH {_living()}
SELECT lineage, max(e_num) AS max_e, max(i_num) AS max_i, max(s_num) AS max_s, max(ina_num) AS max_ina,
       max(summed_hgrnas) AS max_summed, max(summed_hgrnas_active) AS max_active
FROM living WHERE lineage IS NOT NULL GROUP BY lineage
HAVING max(e_num) IS NOT NULL OR max(i_num) IS NOT NULL OR max(s_num) IS NOT NULL OR max(ina_num) IS NOT NULL"""

MONTHLY_BIRTHS = f"""WITH {_living()},
c AS (SELECT lineage, sex, last_day(dob_clean) AS period_end, count(*) AS n_births FROM living
      WHERE dob_clean > DATE '2021-08-01' AND lineage IS NOT NULL AND sex IS NOT NULL GROUP BY ALL)
SELECT lineage, sex, period_end, n_births, (sum(n_births) OVER (PARTITION BY lineage, sex))::BIGINT AS total FROM c"""

QUARTERLY_BIRTHS = f"""WITH imp0 AS (
    SELECT sheet_row, tag, coalesce(cage, 'not included yet') AS cage, coalesce(sex, 'temp') AS sex,
           coalesce(lineage, 'NA') AS lineage, ear, plate, dob, dod
    FROM colony_sheet WHERE NOT ({_ALL_NULL})),
{_parsed('imp0', 'imp')},
kept AS (SELECT {_remap('lineage')} AS lineage, sex, dob_clean FROM imp WHERE NOT transferred AND dob_clean IS NOT NULL),
c AS (SELECT lineage, sex, last_day(date_trunc('quarter', dob_clean) + INTERVAL 2 MONTH)::DATE AS period_end,
             count(*) AS n_births FROM kept GROUP BY ALL)
SELECT lineage, sex, period_end, n_births, (sum(n_births) OVER (PARTITION BY lineage, sex))::BIGINT AS total FROM c"""

MONTHLY_LINEAGE_CAGES = f"""WITH {_living()}
SELECT lineage, last_day(dob_clean) AS period_end, count(cage) AS n_caged FROM living
WHERE dob_clean IS NOT NULL AND lineage IS NOT NULL GROUP BY ALL"""

_TOP_E = f"""{_living()},
top AS (SELECT (row_number() OVER (ORDER BY e_num DESC NULLS LAST, sheet_row) - 1) AS rank,
               sheet_row, tag, e_num, i_num, s_num, summed_hgrnas_active
        FROM living WHERE lineage = 'PB#12' ORDER BY e_num DESC NULLS LAST, sheet_row LIMIT 10)"""

TOP_E_COUNT = f"""WITH {_TOP_E}
SELECT rank, sheet_row, tag, e_num, i_num, s_num, summed_hgrnas_active FROM top"""

GENOTYPE_SHARES = f"""WITH {_TOP_E},
long AS (
    SELECT rank, 'E_num' AS variable, e_num AS value, summed_hgrnas_active AS active FROM top
    UNION ALL SELECT rank, 'I_num', i_num, summed_hgrnas_active FROM top
    UNION ALL SELECT rank, 'S_num', s_num, summed_hgrnas_active FROM top)
SELECT rank, variable, value, active, CASE WHEN active <> 0 THEN value / active END AS var_percent FROM long"""

GENOTYPE_SHARE_HISTOGRAM = f"""WITH {_TOP_E},
long AS (
    SELECT rank, 'E_num' AS variable, e_num AS value FROM top
    UNION ALL SELECT rank, 'I_num', i_num FROM top
    UNION ALL SELECT rank, 'S_num', s_num FROM top),
v AS (SELECT rank::DOUBLE AS x, variable, value FROM long WHERE value IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
binned AS (
    SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((x - lo) / (hi - lo) * 10) + 1, 10) END::BIGINT AS bin,
           variable, value, lo, hi FROM v, b)
SELECT bin, variable, sum(value) AS weight, min(lo) + (bin - 1) * (min(hi) - min(lo)) / 10 AS bin_start,
       min(lo) + bin * (min(hi) - min(lo)) / 10 AS bin_end
FROM binned GROUP BY bin, variable"""

CAGE_TAG_CONTIGUITY = f"""WITH {_living()},
t AS (SELECT cage, sheet_row, tag_clean::HUGEINT AS n,
             lag(tag_clean::HUGEINT) OVER (PARTITION BY cage ORDER BY sheet_row) AS prev
      FROM living WHERE tag_clean IS NOT NULL)
SELECT cage, count(*) AS n_tags, bool_and(prev IS NULL OR n = prev + 1) AS contiguous FROM t GROUP BY cage"""

TOP_ACTIVE_PER_LINEAGE = f"""WITH {_living()},
p AS (SELECT * FROM (VALUES ('#3'), ('#5'), ('ins14'), ('fCas9'), ('PBF')) AS t(pattern)),
r AS (SELECT p.pattern, l.sheet_row, l.tag, l.lineage, l.cage, l.summed_hgrnas_active,
             row_number() OVER (PARTITION BY p.pattern ORDER BY l.summed_hgrnas_active DESC, l.sheet_row) AS rank
      FROM living l JOIN p ON contains(l.lineage, p.pattern) WHERE l.disp_percent >= 1)
SELECT pattern, rank, sheet_row, tag, lineage, cage, summed_hgrnas_active FROM r WHERE rank <= 5"""

DISPENSABLE_RANKING = f"""WITH {_living()}
SELECT sheet_row, tag, cage, sex, color, status, disp_percent,
       row_number() OVER (ORDER BY disp_percent DESC, cage DESC, sheet_row ASC) AS disp_order
FROM living WHERE disp_percent >= 0.2"""

LINEAGE_OVERVIEW = f"""WITH {_living()},
c AS (SELECT *, {_remap('lineage')} AS lineage_canonical, lower({_strip('sex')}) AS s FROM living)
SELECT lineage_canonical, count(*) AS n_animals, count(DISTINCT cage) AS n_cages,
       count(*) FILTER (WHERE s = 'f') AS n_female, count(*) FILTER (WHERE s = 'm') AS n_male,
       count(*) FILTER (WHERE starts_with(status, 'disp')) AS n_dispensable,
       count(*) FILTER (WHERE contains(status, 'breed')) AS n_breeders,
       count(*) FILTER (WHERE genotype IS NULL) AS n_ungenotyped,
       avg(summed_hgrnas_active) AS mean_active, max(dob_clean) AS latest_birth
FROM c WHERE lineage_canonical IS NOT NULL GROUP BY lineage_canonical"""

# ----------------------------------------------------------------- selection

AGE_WINDOW = f"""WITH {_living()}
SELECT sheet_row, tag, cage, sex, lineage, dob_clean,
       TIMESTAMP '2026-09-16' - INTERVAL (13 * 7) DAY AS window_start,
       TIMESTAMP '2026-09-16' - INTERVAL (8 * 7) DAY AS window_end
FROM living
WHERE dob_clean::TIMESTAMP BETWEEN TIMESTAMP '2026-09-16' - INTERVAL (13 * 7) DAY
                               AND TIMESTAMP '2026-09-16' - INTERVAL (8 * 7) DAY
  AND regexp_matches(lineage, 'PB#') AND regexp_matches(sex, 'M')"""

_COHORT = f"""{_living()},
cohort AS (
    SELECT 'M' AS cohort, 0 AS k, * FROM living
    WHERE dob_clean::TIMESTAMP BETWEEN TIMESTAMP '2026-09-16' - INTERVAL 91 DAY AND TIMESTAMP '2026-09-16' - INTERVAL 56 DAY
      AND regexp_matches(lineage, 'PB#') AND regexp_matches(sex, 'M')
    UNION ALL
    SELECT 'F', 1, * FROM living
    WHERE dob_clean::TIMESTAMP BETWEEN TIMESTAMP '2026-09-16' - INTERVAL 63 DAY
                                   AND TIMESTAMP '2026-09-16' - INTERVAL 45 DAY - INTERVAL 12 HOUR
      AND regexp_matches(lineage, 'PB#') AND regexp_matches(sex, 'F')),
ship AS (SELECT *, row_number() OVER (ORDER BY k, lineage NULLS LAST, genotype NULLS LAST, sheet_row) AS ship_order FROM cohort)"""

SHIPMENT_COHORT = f"""WITH {_COHORT}
SELECT cohort, ship_order, sheet_row, tag, cage, sex, lineage, genotype, dob_clean FROM ship"""

REPOSITORY_SHIPMENT_SHEET = f"""WITH {_COHORT}
SELECT s.ship_order, c.tag, c.cage, c.ear, c.sex, c.color, c.genotype, c.dob, c.lineage
FROM ship s JOIN colony_sheet c USING (sheet_row)"""

SHIPMENT_SUMMARY = f"""WITH {_COHORT}
SELECT coalesce(lineage, 'n/a') AS lineage, sex, coalesce(status, 'n/a') AS status, count(*) AS n_animals,
       min(dob_clean) AS first_dob, max(dob_clean) AS last_dob
FROM ship GROUP BY ALL"""

NOTES_SEARCH = f"""WITH {_living()}
SELECT sheet_row, tag, cage, notes FROM living WHERE regexp_matches(notes, '(?i)dermatitis|vet noted')"""

TAG_SEARCH = f"""WITH {_living()}
SELECT sheet_row, tag, cage, sex, lineage FROM living WHERE tag IN {_TAG_TEXT_TAGS}"""

FREEZER_SAMPLES = f"""WITH {_living()}
SELECT sheet_row, tag, cage, lineage, notebook_info,
       row_number() OVER (ORDER BY tag, sheet_row) AS freezer_order
FROM living
WHERE tag IS NOT NULL
  AND NOT coalesce(starts_with(notebook_info, 'T') OR starts_with(notebook_info, 'Plate'), false)
  AND coalesce(lineage <> 'WT-ref', true)"""

SHIPMENT_CANDIDATES = f"""WITH {_living()}
SELECT sheet_row, tag, cage, sex, lineage, status,
       row_number() OVER (ORDER BY sex NULLS LAST, lineage NULLS LAST, tag NULLS LAST, sheet_row) AS candidate_order
FROM living
WHERE ((ends_with(status, 'site_c') AND coalesce(contains(lineage, 'fCas') OR contains(lineage, 'PBF'), false))
       OR coalesce(tag IN {_TAG_TEXT_TAGS}, false))
  AND NOT coalesce(contains(cage, 'HOP'), true)"""

CAGEMATES = f"""WITH {_living()}
SELECT sheet_row, tag, cage, sex, color, lineage, dob_clean FROM living
WHERE cage IN (SELECT cage FROM living WHERE tag_clean IN ('1600', '1650', '1700'))"""

SOLO_MALES = f"""WITH {_living()}
SELECT sheet_row, tag, cage, lineage, dob_clean, status FROM living
WHERE lineage IN ('PB#5', '1702PB#3') AND sex = 'M' AND cage_size = 1"""

PARENTS_OF_LINEAGE = f"""WITH {_living()},
l2 AS (SELECT sheet_row, tag, cage, sex, coalesce(lineage, '--') AS lineage, genotype, status, father, mother FROM living),
pieces AS (
    SELECT DISTINCT unnest(string_split(father, '/')) AS p FROM l2 WHERE contains(lineage, 'fCas9') AND father IS NOT NULL
    UNION SELECT DISTINCT unnest(string_split(mother, '/')) FROM l2 WHERE contains(lineage, 'fCas9') AND mother IS NOT NULL)
SELECT sheet_row, tag, cage, sex, lineage, genotype, status FROM l2 WHERE tag IN (SELECT p FROM pieces)"""

# ------------------------------------------------------------------ breeding

BREEDER_SLOTS = f"""WITH {_slots_cte()}
SELECT file_id, line_no, slot, tag, path_lineage, path_date, source_path, tier FROM slots"""

MANIFEST_STREAM_INGEST = BREEDER_SLOTS

BREEDER_TIERS = f"""WITH {_slots_cte()}
SELECT tier, count(*) AS n_slots, count(DISTINCT tag) AS n_distinct_tags, count(*) FILTER (WHERE tag IS NULL) AS n_empty_slots
FROM slots WHERE tier IN (1, 2) GROUP BY tier"""

BREEDERS_IN_COLONY = f"""WITH {_living()}, {_slots_cte()}
SELECT sheet_row, tag, cage, sex, lineage, status FROM living
WHERE tag IN (SELECT tag FROM slots WHERE tier = 1 AND tag IS NOT NULL)"""

_RECORDS = f"""{_living()}, {_slots_cte()},
records AS (
    SELECT s.file_id, s.line_no, s.slot, s.tag, s.path_lineage, l.sheet_row, l.lineage AS colony_lineage,
           l.cage, l.sex, l.status
    FROM living l RIGHT JOIN slots s ON l.tag_clean = s.tag)"""

BREEDER_RECORDS = f"""WITH {_RECORDS}
SELECT * FROM records"""

BREEDER_AUDIT = f"""WITH {_RECORDS}
SELECT count(*) AS n_records,
       coalesce(count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END), 0) AS n_distinct_status,
       coalesce(count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END), 0) <= 1 AS all_one_status,
       CASE WHEN coalesce(count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END), 0) <= 1
            THEN max(status) END AS the_status
FROM records"""

MISSING_BREEDERS = f"""WITH {_living()}, {_slots_cte()}
SELECT DISTINCT tag FROM slots
WHERE tag IS NOT NULL AND tag NOT IN (SELECT tag_clean FROM living WHERE tag_clean IS NOT NULL)"""

AVAILABLE_STUDS = f"""WITH {_living()}, {_slots_cte()}
SELECT sheet_row, tag, cage, sex, lineage, status, e_num, i_num, s_num,
       row_number() OVER (ORDER BY e_num NULLS LAST, i_num NULLS LAST, s_num NULLS LAST, sheet_row) AS stud_order
FROM living
WHERE (tag IS NULL OR tag NOT IN (SELECT tag FROM slots WHERE tag IS NOT NULL))
  AND status <> 'requested euthanasia'
  AND NOT (contains(status, 'fd') OR contains(status, 'breeder-may') OR contains(status, 'experimental'))
  AND coalesce(contains(lineage, 'PB#'), false)
  AND (sex IS NULL OR lower(sex) <> 'f')"""

BREEDING_CANDIDATES = f"""WITH {_living()}, {_slots_cte()}
SELECT sheet_row, tag, cage, sex, lineage, dob_clean, status, early_and_mid_ct, summed_hgrnas_active,
       row_number() OVER (ORDER BY early_and_mid_ct DESC NULLS LAST, sheet_row) AS candidate_order
FROM living
WHERE (tag_clean IS NULL OR tag_clean NOT IN (SELECT tag FROM slots WHERE tier = 1 AND tag IS NOT NULL))
  AND coalesce(contains(lineage, 'PB#'), false)
  AND coalesce(dob_clean > DATE '2020-04-01', false)
  AND NOT (contains(status, 'tier1_confirmed') OR contains(status, 'breed'))
  AND coalesce(lower(sex) = 'm', false)"""

BREEDER_RECONCILIATION = f"""WITH {_living()}, {_slots_cte()},
m AS (SELECT s.file_id, s.line_no, s.slot, l.sheet_row, l.status
      FROM slots s JOIN living l ON l.tag_clean = s.tag),
agg AS (SELECT file_id, line_no, slot, count(*) AS n,
               bool_or(contains(status, 'breed') OR contains(status, 'tier1')) AS marked
        FROM m GROUP BY ALL),
sts AS (SELECT file_id, line_no, slot, list(status ORDER BY o) AS colony_statuses
        FROM (SELECT file_id, line_no, slot, status, min(sheet_row) AS o FROM m GROUP BY ALL) GROUP BY ALL)
SELECT s.file_id, s.line_no, s.slot, s.tag, s.path_lineage, s.path_date, s.tier,
       coalesce(a.n, 0) AS n_colony_rows, coalesce(a.n, 0) > 0 AS in_colony, coalesce(a.marked, false) AS marked_breeder,
       coalesce(t.colony_statuses, []::VARCHAR[]) AS colony_statuses
FROM slots s
LEFT JOIN agg a USING (file_id, line_no, slot)
LEFT JOIN sts t USING (file_id, line_no, slot)"""

_HISTORY = f"""hist0 AS (
    SELECT 'live' AS sheet, sheet_row, {_SHEET} FROM colony_sheet
    UNION ALL SELECT 'archive', sheet_row, {_SHEET} FROM colony_archive),
{_parsed('hist0', 'hist')}"""

BREEDER_PRODUCTIVITY = f"""WITH {_HISTORY}, {_slots_cte()},
breeders AS (SELECT DISTINCT tag FROM slots WHERE tag IS NOT NULL),
mpieces AS (
    SELECT sheet, sheet_row, tag_clean, dob_clean, unnest(string_split(mother, '/')) AS piece FROM hist WHERE mother IS NOT NULL),
links AS (
    SELECT DISTINCT sheet, sheet_row, tag_clean, dob_clean, k AS tag FROM (
        SELECT sheet, sheet_row, tag_clean, dob_clean, trim({_strip('father')}, 't') AS k FROM hist WHERE father IS NOT NULL
        UNION ALL
        SELECT sheet, sheet_row, tag_clean, dob_clean, trim({_strip('piece')}, 't') FROM mpieces))
SELECT b.tag, count(l.sheet_row) AS n_offspring_rows, count(DISTINCT l.tag_clean) AS n_offspring,
       min(l.dob_clean) AS first_birth, max(l.dob_clean) AS last_birth
FROM breeders b LEFT JOIN links l USING (tag) GROUP BY b.tag"""

BREEDING_PAIR_HISTORY = f"""WITH {_HISTORY}, {_slots_cte()},
lines AS (
    SELECT file_id, line_no, max(tag) FILTER (WHERE slot = 'Male') AS male,
           list_sort(list_distinct(coalesce(list(tag) FILTER (WHERE slot <> 'Male' AND tag IS NOT NULL),
                                            []::VARCHAR[]))) AS females,
           max(path_date) AS path_date
    FROM slots GROUP BY file_id, line_no),
pg AS (
    SELECT male, females,
           min(coalesce(try_strptime(path_date, '%Y-%m-%d'), try_strptime(path_date, '%y%m%d'))::DATE) AS first_listed,
           max(coalesce(try_strptime(path_date, '%Y-%m-%d'), try_strptime(path_date, '%y%m%d'))::DATE) AS last_listed,
           count(DISTINCT file_id) AS n_manifests
    FROM lines WHERE male IS NOT NULL OR len(females) > 0 GROUP BY male, females),
gm AS (SELECT male, females, first_listed, unnest(females) AS mother_key FROM pg),
pups AS (
    SELECT DISTINCT sheet, sheet_row, dob_clean, trim({_strip('piece')}, 't') AS mother_key
    FROM (SELECT sheet, sheet_row, dob_clean, unnest(string_split(mother, '/')) AS piece
          FROM hist WHERE mother IS NOT NULL AND dob_clean IS NOT NULL)),
lit AS (
    SELECT gm.male, gm.females, count(DISTINCT (p.mother_key, p.dob_clean)) AS nl,
           count(DISTINCT (p.sheet, p.sheet_row)) AS np
    FROM gm JOIN pups p ON gm.mother_key = p.mother_key
    WHERE p.dob_clean >= gm.first_listed GROUP BY gm.male, gm.females)
SELECT pg.male, pg.females, pg.first_listed, pg.last_listed, pg.n_manifests,
       CASE WHEN pg.first_listed IS NOT NULL THEN coalesce(lit.nl, 0) END AS n_litters_since,
       CASE WHEN pg.first_listed IS NOT NULL THEN coalesce(lit.np, 0) END AS n_pups_since
FROM pg LEFT JOIN lit ON pg.male IS NOT DISTINCT FROM lit.male AND pg.females = lit.females"""

# -------------------------------------------------------------------- plates

_SAMPLES = f"""samples AS (
    SELECT *, coalesce(lineage, strain, '--') AS lineage_out,
           CASE WHEN length("column") = 1 THEN '0' || "column" ELSE "column" END AS column_out,
           string_split(lower(parents), 'x')[1] AS father, string_split(lower(parents), 'x')[2] AS mother,
           CASE WHEN regexp_full_match({_strip('tag')}, '[0-9]+') THEN 't' || tag ELSE tag END AS tag_label
    FROM plate_sheets
    WHERE NOT (plate IS NULL AND "row" IS NULL AND "column" IS NULL AND tag IS NULL AND parents IS NULL
               AND strain IS NULL AND lineage IS NULL AND cage IS NULL AND ear IS NULL AND sex IS NULL
               AND color IS NULL AND name IS NULL AND genotype IS NULL AND dob IS NULL AND dod IS NULL
               AND notes IS NULL)),
samples2 AS (
    SELECT *, plate || '-' || "row" || column_out AS plate_pos,
           coalesce(tag, '') || chr(10) || lineage_out AS info
    FROM samples)"""

_PROBLEMS = f"""{_SAMPLES},
flags AS (
    SELECT s.workbook, NOT EXISTS (SELECT 1 FROM well_positions w WHERE w."row" = s."row" AND w."column" = s.column_out) AS off
    FROM samples2 s),
dups AS (
    SELECT workbook, count(*) AS n FROM (
        SELECT workbook, plate, "row", column_out FROM samples2 GROUP BY ALL HAVING count(*) >= 2) GROUP BY workbook),
problems AS (
    SELECT f.workbook, count(*) AS n_samples, coalesce(max(d.n), 0) AS n_duplicate_wells,
           count(*) FILTER (WHERE f.off) AS n_off_grid
    FROM flags f LEFT JOIN dups d USING (workbook) GROUP BY f.workbook
    HAVING coalesce(max(d.n), 0) > 0 OR count(*) FILTER (WHERE f.off) > 0)"""

_GRID = f"""{_PROBLEMS},
accepted AS (SELECT * FROM samples2 WHERE workbook NOT IN (SELECT workbook FROM problems WHERE n_duplicate_wells > 0)),
plates AS (SELECT DISTINCT workbook, plate FROM accepted WHERE plate IS NOT NULL),
cells AS (SELECT p.workbook, p.plate, w.well_index, w."row", w."column" FROM plates p, well_positions w),
grid AS (
    SELECT coalesce(c.workbook, a.workbook) AS workbook, coalesce(c.plate, a.plate) AS plate,
           coalesce(c."row", a."row") AS "row", coalesce(c."column", a.column_out) AS "column",
           c.well_index AS well_order, a.sample_row, a.modified_at, a.tag, a.tag_label, a.lineage_out, a.info,
           a.plate_pos, a.cage, a.ear, a.sex, a.color, a.name, a.genotype, a.dob, a.dod, a.father, a.mother, a.notes
    FROM cells c FULL JOIN accepted a
      ON c.workbook = a.workbook AND c.plate = a.plate AND c."row" = a."row" AND c."column" = a.column_out)"""

_MASTER_VALUES = """coalesce(tag, '') AS tag, coalesce(cage, '') AS cage, coalesce(ear, '') AS ear, coalesce(sex, '') AS sex,
       coalesce(color, '') AS color, coalesce(name, '') AS name, coalesce(genotype, '') AS genotype,
       coalesce(dob, '') AS dob, coalesce(dod, '') AS dod, coalesce(father, '') AS father,
       coalesce(mother, '') AS mother, coalesce(lineage_out, '') AS lineage, '' AS genotyping_library,
       coalesce(plate_pos, '') AS plate_pos, coalesce(notes, '') AS notes"""

PLATE_SAMPLES_PARSE = f"""WITH {_SAMPLES}
SELECT sample_row, workbook, plate, "row", column_out, tag, tag_label, lineage_out, father, mother, plate_pos, info
FROM samples2"""

DUPLICATE_WELL_REPORT = f"""WITH {_PROBLEMS}
SELECT workbook, n_samples, n_duplicate_wells, n_off_grid FROM problems"""

PLATE_WORKBOOK_PROCESSING = f"""WITH {_GRID}
SELECT workbook, plate, "row", "column", tag_label, lineage_out AS lineage, well_order FROM grid"""

PLATE_LAYOUT = f"""WITH {_GRID}
SELECT workbook, plate, "row", """ + ", ".join(
    f"coalesce(max(info) FILTER (WHERE \"column\" = '{c:02d}'), 'empty') AS c{c:02d}" for c in range(1, 13)
) + """
FROM grid WHERE well_order IS NOT NULL GROUP BY workbook, plate, "row\""""

PLATE_MASTER_ROWS = f"""WITH {_GRID}
SELECT workbook, plate, "row", "column", {_MASTER_VALUES} FROM grid"""

MASTER_SHEET_UPSERT = f"""WITH {_GRID},
mr AS (SELECT modified_at, sample_row, {_MASTER_VALUES} FROM grid WHERE sample_row IS NOT NULL),
keyed AS (SELECT *, {_tag_clean('tag')} AS k FROM mr WHERE tag <> ''),
chosen AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY modified_at DESC, sample_row DESC) AS r FROM keyed WHERE k IS NOT NULL)
    WHERE r = 1),
sheet AS (SELECT *, {_tag_clean('tag')} AS k FROM colony_sheet)
SELECT s.sheet_row, s.tag, s.cage, s.sex, s.lineage, CASE WHEN c.k IS NOT NULL THEN c.plate_pos ELSE s.plate END AS plate,
       'sheet' AS origin
FROM sheet s LEFT JOIN chosen c ON s.k = c.k
UNION ALL
SELECT NULL, tag, cage, sex, lineage, plate_pos, 'plate' FROM chosen
WHERE k NOT IN (SELECT k FROM sheet WHERE k IS NOT NULL)"""

PLATE_PICK_LIST = f"""WITH {_parsed('colony_sheet', 'sheet')}
SELECT sheet_row,
       CASE WHEN regexp_full_match({_strip('tag')}, '[0-9]+') THEN 't' || {_strip('tag')} ELSE tag END AS tag_label,
       lineage, plate_id, well_row, well_column, position,
       row_number() OVER (ORDER BY plate_id NULLS LAST, well_row NULLS LAST, well_column NULLS LAST, sheet_row) AS pick_order
FROM sheet WHERE plate_id IN ('T1000', 'T1001')"""

_ASSIGN = f"""{_living()},
ung AS (SELECT sheet_row, tag, lineage, row_number() OVER (ORDER BY sheet_row) - 1 AS k
        FROM living WHERE contains(lineage, 'ins14') AND genotype IS NULL),
assigned AS (
    SELECT u.sheet_row, u.tag, u.lineage, (u.k // 96 + 1)::BIGINT AS plate_no, (u.k % 96)::BIGINT AS well_index,
           w."row" AS well_row, w."column" AS well_column
    FROM ung u JOIN well_positions w ON w.well_index = u.k % 96)"""

UNGENOTYPED_WELL_ASSIGNMENT = f"""WITH {_ASSIGN}
SELECT * FROM assigned"""

PLATE_VALUE_MAP = f"""WITH {_ASSIGN},
rows8 AS (SELECT DISTINCT a.plate_no, r.well_row FROM assigned a,
          (VALUES ('A'), ('B'), ('C'), ('D'), ('E'), ('F'), ('G'), ('H')) AS r(well_row))
SELECT r.plate_no, r.well_row, """ + ", ".join(
    f"max(a.tag) FILTER (WHERE a.well_column = '{c:02d}') AS t{c:02d}" for c in range(1, 13)
) + """
FROM rows8 r LEFT JOIN assigned a USING (plate_no, well_row) GROUP BY r.plate_no, r.well_row"""

SOURCE_FRESHNESS = """SELECT 'manifest' AS kind, path, strftime(timezone('UTC', modified_at), '%Y-%m-%d %H:%M:%S') AS modified
FROM manifest_files
UNION ALL
SELECT 'workbook', workbook, strftime(timezone('UTC', max(modified_at)), '%Y-%m-%d %H:%M:%S')
FROM plate_sheets GROUP BY workbook"""

# ------------------------------------------------------------------- history

LIVE_ARCHIVE_UNION = f"""SELECT 'live' AS sheet, sheet_row, {_SHEET} FROM colony_sheet
UNION ALL SELECT 'archive', sheet_row, {_SHEET} FROM colony_archive"""

PEDIGREE_THREE_GENERATIONS = f"""WITH {_HISTORY},
pieces AS (
    SELECT tag_clean AS child, unnest(string_split(father, '/')) AS p FROM hist WHERE tag_clean IS NOT NULL AND father IS NOT NULL
    UNION ALL
    SELECT tag_clean, unnest(string_split(mother, '/')) FROM hist WHERE tag_clean IS NOT NULL AND mother IS NOT NULL),
links AS (SELECT DISTINCT child, {_tag_clean('p')} AS parent FROM pieces WHERE {_tag_clean('p')} IS NOT NULL),
g2 AS (SELECT DISTINCT a.child, b.parent FROM links a JOIN links b ON a.parent = b.child),
g3 AS (SELECT DISTINCT a.child, b.parent FROM g2 a JOIN links b ON a.parent = b.child),
allg AS (SELECT child, parent, 1 AS g FROM links UNION ALL SELECT child, parent, 2 FROM g2
         UNION ALL SELECT child, parent, 3 FROM g3)
SELECT child AS tag, parent AS ancestor, min(g)::INTEGER AS generation FROM allg GROUP BY child, parent"""

# Ends only where no animal is its own ancestor.
GENERATION_NUMBERS = f"""WITH RECURSIVE {_HISTORY},
pieces AS (
    SELECT tag_clean AS child, unnest(string_split(father, '/')) AS p FROM hist WHERE tag_clean IS NOT NULL AND father IS NOT NULL
    UNION ALL
    SELECT tag_clean, unnest(string_split(mother, '/')) FROM hist WHERE tag_clean IS NOT NULL AND mother IS NOT NULL),
links AS (SELECT DISTINCT child, {_tag_clean('p')} AS parent FROM pieces WHERE {_tag_clean('p')} IS NOT NULL),
depths AS (
    SELECT DISTINCT parent AS tag, 0 AS depth FROM links
    UNION
    SELECT l.child, d.depth + 1 FROM depths d JOIN links l ON l.parent = d.tag),
deepest AS (SELECT tag, max(depth) AS depth FROM depths GROUP BY tag),
parents AS (SELECT child, count(*) AS n FROM links GROUP BY child),
animals AS (SELECT DISTINCT tag_clean FROM hist WHERE tag_clean IS NOT NULL)
SELECT a.tag_clean, coalesce(d.depth, 0)::BIGINT AS generation, coalesce(p.n, 0) AS n_parents
FROM animals a LEFT JOIN deepest d ON a.tag_clean = d.tag LEFT JOIN parents p ON a.tag_clean = p.child"""

LITTER_SIZES = f"""WITH {_HISTORY},
r AS (SELECT sheet, sheet_row, tag_clean, {_strip('mother')} AS mother, dob_clean, lower({_strip('sex')}) AS s,
             {_strip('father')} AS father
      FROM hist WHERE mother IS NOT NULL AND dob_clean IS NOT NULL),
pick AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tag_clean ORDER BY CASE WHEN sheet = 'live' THEN 0 ELSE 1 END, sheet_row) AS k
    FROM r WHERE tag_clean IS NOT NULL) WHERE k = 1
    UNION ALL SELECT *, 1 FROM r WHERE tag_clean IS NULL)
SELECT mother, dob_clean, count(*) AS n_pups, count(*) FILTER (WHERE s = 'f') AS n_female,
       count(*) FILTER (WHERE s = 'm') AS n_male, count(DISTINCT father) AS father_cells
FROM pick GROUP BY mother, dob_clean"""

MONTHLY_CENSUS = f"""WITH {_HISTORY},
r AS (SELECT dob_clean, parsed_dod FROM hist WHERE dob_clean IS NOT NULL AND NOT (dead AND parsed_dod IS NULL)),
months AS (SELECT last_day(d)::DATE AS month_end FROM range(DATE '2019-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(d))
SELECT m.month_end,
       (SELECT count(*) FROM r WHERE last_day(dob_clean) = m.month_end) AS n_born,
       (SELECT count(*) FROM r WHERE last_day(parsed_dod) = m.month_end) AS n_died,
       (SELECT count(*) FROM r WHERE dob_clean <= m.month_end AND (parsed_dod IS NULL OR parsed_dod > m.month_end)) AS n_alive
FROM months m"""

DUPLICATE_ANIMAL_ROWS = f"""WITH t AS (SELECT *, {_tag_clean('tag')} AS tag_clean FROM colony_sheet)
SELECT tag_clean, count(*) AS n_rows, count(DISTINCT ({_SHEET})) AS n_versions, list(sheet_row ORDER BY sheet_row) AS sheet_rows
FROM t WHERE tag_clean IS NOT NULL GROUP BY tag_clean HAVING count(*) >= 2"""

_OTHERS_NULL = " AND ".join(f"{c} IS NULL" for c in SHEET_COLUMNS if c != "cage")

SHEET_VALIDATION = f"""WITH {_parsed('colony_sheet', 'sheet')},
f AS (SELECT *, ({_ALL_NULL}) AS blank_row, (cage IS NOT NULL AND {_OTHERS_NULL}) AS header_row FROM sheet),
g AS (SELECT sheet_row, blank_row, header_row,
             (NOT blank_row AND NOT header_row) AS reg, tag, tag_clean, dob, dob_clean, sex, cage, plate, well_row FROM f),
h AS (SELECT sheet_row, blank_row, header_row,
             reg AND tag_clean IS NULL AS missing_tag,
             reg AND tag IS NOT NULL AND NOT regexp_full_match({_strip('tag')}, '[0-9]+') AS odd_tag,
             reg AND dob IS NOT NULL AND dob_clean IS NULL AS bad_dob,
             reg AND NOT coalesce(lower({_strip('sex')}) IN ('f', 'm'), false) AS bad_sex,
             reg AND cage IS NULL AS no_cage,
             reg AND plate IS NOT NULL AND well_row IS NULL AS bad_plate
      FROM g)
SELECT * FROM h
WHERE blank_row OR header_row OR missing_tag OR odd_tag OR bad_dob OR bad_sex OR no_cage OR bad_plate"""

# ------------------------------------------------------------- status edits

_UPDATES = f"""u AS (SELECT DISTINCT ON (update_id) *, {_tag_clean('tag')} AS k FROM status_updates ORDER BY update_id),
ld AS (SELECT k, dod, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY recorded_at DESC, update_id DESC) AS r
    FROM u WHERE dod IS NOT NULL AND k IS NOT NULL) WHERE r = 1),
lc AS (SELECT k, cage, recorded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY recorded_at DESC, update_id DESC) AS r
    FROM u WHERE cage IS NOT NULL AND k IS NOT NULL) WHERE r = 1),
n AS (SELECT k, count(*) AS n_updates, max(recorded_at) AS last_recorded_at FROM u WHERE k IS NOT NULL GROUP BY k)"""

_MERGED = f"""{_UPDATES},
sk AS (SELECT *, {_tag_clean('tag')} AS k FROM colony_sheet),
merged AS (
    SELECT s.sheet_row, s.tag,
           CASE WHEN lc.k IS NOT NULL THEN lc.cage ELSE s.cage END AS cage,
           CASE WHEN ld.k IS NOT NULL THEN nullif(ld.dod, '') ELSE s.dod END AS dod,
           coalesce(n.n_updates, 0) AS n_updates, n.last_recorded_at,
           s.ear, s.sex, s.color, s.name, s.genotype, s.dob, s.father, s.mother, s.lineage, s.plate,
           s.genotyping_library, s.notes, s.notebook_info
    FROM sk s LEFT JOIN ld ON s.k = ld.k LEFT JOIN lc ON s.k = lc.k LEFT JOIN n ON s.k = n.k)"""

STATUS_UPDATES_MERGE = f"""WITH {_MERGED}
SELECT sheet_row, tag, cage, dod, n_updates, last_recorded_at FROM merged"""

CURRENT_STATUS_STREAM = f"""WITH {_UPDATES}
SELECT n.k AS tag_clean, nullif(ld.dod, '') AS dod, ld.recorded_at AS dod_recorded_at, lc.cage,
       lc.recorded_at AS cage_recorded_at, n.n_updates
FROM n LEFT JOIN ld USING (k) LEFT JOIN lc USING (k)"""

STATUS_HISTORY = f"""WITH {_UPDATES}
SELECT k AS tag_clean, update_id, row_number() OVER (PARTITION BY k ORDER BY recorded_at, update_id) AS seq,
       recorded_at, received_at, dod, cage, source
FROM u WHERE k IS NOT NULL"""

CAGE_MOVES = f"""WITH u AS (SELECT DISTINCT ON (update_id) *, {_tag_clean('tag')} AS k FROM status_updates ORDER BY update_id),
e AS (SELECT k, update_id, cage, recorded_at, source,
             row_number() OVER (PARTITION BY k ORDER BY recorded_at, update_id) AS seq,
             lag(cage) OVER (PARTITION BY k ORDER BY recorded_at, update_id) AS prev
      FROM u WHERE k IS NOT NULL AND cage IS NOT NULL),
s AS (SELECT {_tag_clean('tag')} AS k, cage,
             row_number() OVER (PARTITION BY {_tag_clean('tag')} ORDER BY sheet_row) AS r
      FROM colony_sheet),
m AS (SELECT e.*, CASE WHEN e.seq = 1 THEN s.cage ELSE e.prev END AS from_cage
      FROM e LEFT JOIN s ON e.k = s.k AND s.r = 1)
SELECT k AS tag_clean, seq, from_cage, cage AS to_cage, recorded_at, update_id, source
FROM m WHERE from_cage IS DISTINCT FROM cage"""

UPDATE_LATENESS = """WITH c AS (SELECT source, update_id, count(*) AS copies,
                  max(epoch_us(received_at) - epoch_us(recorded_at)) / 1e6 AS delay
           FROM status_updates GROUP BY source, update_id)
SELECT source, count(*) AS n_updates, count(*) FILTER (WHERE delay > 86400) AS n_late,
       max(delay) AS max_delay_seconds, sum(copies - 1)::BIGINT AS n_redelivered
FROM c GROUP BY source"""

HOURLY_UPDATE_COUNTS = """WITH u AS (SELECT DISTINCT ON (update_id) * FROM status_updates ORDER BY update_id),
h AS (SELECT timezone('UTC', date_trunc('hour', timezone('UTC', recorded_at))) AS window_start, * FROM u)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, source, count(*) AS n_updates,
       count(dod) AS n_status, count(cage) AS n_moves
FROM h GROUP BY window_start, source"""

CURRENT_CAGE_CONSOLIDATION = f"""WITH {_MERGED},
cur AS (SELECT sheet_row, {_SHEET} FROM merged),
{_living('cur')},
{_cage_report('living')}"""


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query whose result SQL can state."""
    return {
        name.lower(): sql
        for name, sql in globals().items()
        if name.isupper() and not name.startswith("_") and isinstance(sql, str) and name != "SHEET_COLUMNS"
        and sql.lstrip().upper().startswith(("WITH", "SELECT"))
    }
