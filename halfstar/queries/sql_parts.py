"""Common table expressions (CTEs) shared by the queries' SQL statements, in DuckDB's dialect."""

DAY_NUMBER = "CAST(floor((ts + 43200) / 86400) AS BIGINT)"
DAY = f"DATE '1970-01-01' + CAST({DAY_NUMBER} AS INTEGER)"
IS_USABLE = """(user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
    AND rating IS NOT NULL AND isfinite(rating))"""

# `pieces` has one row per movie and non-empty genre token, including duplicates.
# `labels` deduplicates it.
GENRES = """pieces AS (
    SELECT item_id, trim(piece, ' ') AS genre
    FROM (SELECT item_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE genre <> ''),
labels AS (SELECT DISTINCT * FROM pieces),
names AS (SELECT * FROM labels WHERE genre <> '(no genres listed)')"""


def usable_rows_cte(name: str, table: str) -> str:
    return f"""{name} AS (
    SELECT *, {DAY_NUMBER} AS day_number, {DAY} AS day FROM {table} WHERE {IS_USABLE})"""


USABLE_RATINGS = usable_rows_cte("used", "ratings")
PROBE = usable_rows_cte("probe", "probe_ratings")
FULL_PROBE = f"probe AS (SELECT *, {DAY} AS day FROM probe_ratings)"
EVENTS = usable_rows_cte("events", "(SELECT DISTINCT * FROM rating_feed)")


def effects_ctes(
    lam: float | str, source: str = "used", prefix: str = "", mean_source: str = ""
) -> str:
    """Build the CTEs for one fit: `mean`, `items`, `users`, `days` and long-format `effects`."""
    p, shrinkage = prefix, f"/ (count(*) + {lam})"
    return f"""{p}mean AS (SELECT avg(rating) AS mu FROM {mean_source or source}),
{p}items AS (
    SELECT item_id, count(*) AS n, sum(rating - mu) {shrinkage} AS b_i
    FROM {source}, {p}mean GROUP BY item_id),
{p}users AS (
    SELECT user_id, count(*) AS n, sum(rating - mu - b_i) {shrinkage} AS b_u
    FROM {source} JOIN {p}items USING (item_id), {p}mean GROUP BY user_id),
{p}days AS (
    SELECT day, count(*) AS n, sum(rating - mu - b_i - b_u) {shrinkage} AS b_t
    FROM {source} JOIN {p}items USING (item_id) JOIN {p}users USING (user_id), {p}mean
    GROUP BY day),
{p}effects AS (
    SELECT 'item' AS kind, item_id AS entity, n, b_i AS effect FROM {p}items
    UNION ALL SELECT 'user', user_id, n, b_u FROM {p}users
    UNION ALL SELECT 'day', day - DATE '1970-01-01', n, b_t FROM {p}days)"""


def predictions(source: str = "probe") -> str:
    """Build CTEs `predicted` (source rows with effects and `pred`) and `scored` (non-null `pred`)."""
    return f"""predicted AS (
    SELECT {source}.*, mu, b_i, b_u, b_t, items.n AS item_n, users.n AS user_n,
           mu + b_i + b_u + coalesce(b_t, 0) AS pred
    FROM {source} LEFT JOIN items USING (item_id) LEFT JOIN users USING (user_id)
         LEFT JOIN days USING (day), mean),
scored AS (SELECT * FROM predicted WHERE pred IS NOT NULL)"""


# Usable ratings with their residuals after subtracting the mean and the item and user effects.
RESIDUALS = """residuals AS (
    SELECT used.*, rating - mu - b_i - b_u AS residual
    FROM used JOIN items USING (item_id) JOIN users USING (user_id), mean)"""


def separate_fits_ctes(param_grid: str, train: str, test: str) -> str:
    """Build CTEs that fit one model per parameter set and report its `n` and `rmse` in `errors`.

    `param_grid` is a query returning `lam_item`, `lam_user` and `lam_day`, exposed as the
    `settings` CTE. `train` and `test` are FROM clauses that join `settings` to rating rows.
    """
    return f"""settings AS MATERIALIZED (SELECT row_number() OVER () AS fit, * FROM ({param_grid})),
fit_rows AS (SELECT * FROM {train}),
fit_mean AS (SELECT fit, avg(rating) AS mu FROM fit_rows GROUP BY fit),
fit_items AS (
    SELECT fit, item_id, mu, sum(rating - mu) / (count(*) + lam_item) AS b_i
    FROM fit_rows JOIN fit_mean USING (fit) GROUP BY fit, item_id, mu, lam_item),
fit_users AS (
    SELECT fit, user_id, sum(rating - mu - b_i) / (count(*) + lam_user) AS b_u
    FROM fit_rows JOIN fit_items USING (fit, item_id) GROUP BY fit, user_id, lam_user),
fit_days AS (
    SELECT fit, day, sum(rating - mu - b_i - b_u) / (count(*) + lam_day) AS b_t
    FROM fit_rows JOIN fit_items USING (fit, item_id) JOIN fit_users USING (fit, user_id)
    GROUP BY fit, day, lam_day),
fit_errors AS (
    SELECT fit, count(*) AS n, sqrt(avg((rating - mu - b_i - b_u - coalesce(b_t, 0)) ^ 2)) AS rmse
    FROM (SELECT * FROM {test}) JOIN fit_items USING (fit, item_id)
         JOIN fit_users USING (fit, user_id) LEFT JOIN fit_days USING (fit, day)
    GROUP BY fit),
errors AS (
    SELECT settings.*, coalesce(n, 0) AS n, rmse FROM settings LEFT JOIN fit_errors USING (fit))"""


SHARED_LAMBDAS = """SELECT step / 4 AS lam, lam AS lam_item, lam AS lam_user, lam AS lam_day
    FROM range(41) AS grid(step)"""


def frequency_effects_ctes(
    source: str = "used", scales: str = "VALUES (10000, -1000)"
) -> str:
    """Build the `freq_items` and `freq_users` CTEs for each (`log_base`, `divisor`) in `scales`."""
    return f"""freq_rows AS (
    SELECT *, avg(rating) OVER () AS mu, count(*) OVER (PARTITION BY day) AS day_count
    FROM {source}),
freq_items AS (
    SELECT log_base, divisor, item_id, mu, count(*) AS n, avg(log(log_base, day_count)) AS f,
           avg(rating - mu) / (1 + f / divisor) AS b_i
    FROM freq_rows, ({scales}) AS scales(log_base, divisor)
    GROUP BY log_base, divisor, item_id, mu),
freq_users AS (
    SELECT log_base, divisor, user_id, count(*) AS n, avg(rating - mu - b_i) AS b_u
    FROM {source} JOIN freq_items USING (item_id) GROUP BY log_base, divisor, user_id)"""


def stratified_sample_ctes(
    name: str, source: str, sample_denominator: int, seed: int
) -> str:
    """Build CTEs that add `stratum`, `held_out` and `known` to the source rows.

    `known` is true when the user and the item both appear outside the holdout.
    """
    return f"""{name}_breaks AS (
    SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS breaks
    FROM {source}),
{name}_entrants AS (
    SELECT user_id, item_id, rating, ts, day, day_number,
           greatest(1, len([edge FOR edge IN breaks IF edge < rating])) AS stratum,
           md5(concat_ws(':', {seed}, user_id, item_id)) AS ticket
    FROM {source}, {name}_breaks),
{name}_drawn AS (
    SELECT *, rank() OVER (PARTITION BY stratum ORDER BY ticket)
              <= ceil(count(*) OVER (PARTITION BY stratum) / {sample_denominator}) AS held_out
    FROM {name}_entrants),
{name} AS (
    SELECT *, bool_or(NOT held_out) OVER (PARTITION BY user_id)
              AND bool_or(NOT held_out) OVER (PARTITION BY item_id) AS known
    FROM {name}_drawn)"""


def sets(
    holdout_spec: tuple[int, int] = (10, 1), test_spec: tuple[int, int] = (2, 2)
) -> str:
    """Build the `train`, `test`, `dev`, `validation` and `labelled` CTEs.

    `labelled` holds all usable rows with their `set_name`. Each spec is `(n, seed)` for a
    stratified sample of 1/n of the rows.
    """
    return f"""{USABLE_RATINGS}, {stratified_sample_ctes("first_draw", "used", *holdout_spec)},
validation AS (SELECT * FROM first_draw WHERE held_out AND known),
dev AS (SELECT * FROM first_draw WHERE NOT (held_out AND known)),
{stratified_sample_ctes("second_draw", "dev", *test_spec)},
train AS (SELECT * FROM second_draw WHERE NOT held_out),
test AS (SELECT * FROM second_draw WHERE held_out AND known),
labelled AS (
    SELECT *, 'validation' AS set_name FROM validation
    UNION ALL
    SELECT *, CASE WHEN NOT held_out THEN 'train' WHEN known THEN 'test' ELSE 'discarded' END
    FROM second_draw)"""


MODELLING_SETS = sets()

# Histograms of `effects`. Includes the final SELECT, so it must come last in a statement.
HISTOGRAMS = """layout AS (
    SELECT kind, max(effect) - min(effect) AS extent, if(extent < 1e-12, 0.1, extent / 29) AS w,
           w / 2 + floor((min(effect) - w / 2) / w) * w AS origin
    FROM effects GROUP BY kind),
occupied AS (
    SELECT kind, CAST(greatest(1, ceil((effect - origin) / w - 1e-8)) AS INTEGER) AS bin,
           count(*) AS n
    FROM effects JOIN layout USING (kind) GROUP BY ALL),
bins AS (SELECT kind, unnest(generate_series(1, max(bin))) AS bin FROM occupied GROUP BY kind)
SELECT kind, CAST(bin AS INTEGER) AS bin, origin + (bin - 1) * w AS lo, lo + w AS hi,
       coalesce(n, 0) AS n
FROM bins JOIN layout USING (kind) LEFT JOIN occupied USING (kind, bin)"""
