"""DuckDB statements of text-preparation results that SQL can express.

Each states the result over tables registered as views under their names, independently
of the Spark code; the tests run both and compare.
"""

#: Effects of five text filters in every order, by language.
FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents
), split AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        min(doc_id) OVER (PARTITION BY text) AS first_id
    FROM texts
), tested AS (
    SELECT part, doc_id, [
        len(words) < 100,
        100 * len(list_distinct(words)) < 80 * len(words),
        100 * length(regexp_replace(text, '[^A-Z]+', '', 'g')) > 10 * length(text),
        regexp_matches(text, '[#$%&*|]'),
        coalesce(doc_id > first_id, false)] AS fails
    FROM split
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
    SELECT filter_order, step, list_transform(string_split(filter_order, ''), lambda x: ascii(x) - 64) AS places
    FROM orders, range(1, 6) t(step)
), labelled AS (
    SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id
), counts AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM tested LEFT JOIN labelled USING (doc_id) GROUP BY ALL
), seen AS (
    SELECT *, fails[places[step]] AS own, list_contains(list_transform(places[:step - 1], lambda p: fails[p]), true) AS gone,
        len(list_filter(fails, lambda x: x)) AS failed
    FROM counts, steps
), done AS (
    SELECT part, filter_order, step,
        coalesce(sum(n) FILTER (NOT own AND NOT gone), 0) AS kept,
        coalesce(sum(n) FILTER (own AND NOT gone), 0) AS removed,
        coalesce(sum(n) FILTER (own AND gone), 0) AS redundant,
        coalesce(sum(n) FILTER (own AND failed = 1), 0) AS unique_fails,
        coalesce(sum(good) FILTER (own AND NOT gone), 0) AS good_lost,
        coalesce(sum(toxic) FILTER (own AND NOT gone), 0) AS toxic_lost
    FROM seen GROUP BY ALL
)
SELECT part, filter_order, CAST(step AS INT) AS step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed,
    CAST(redundant AS BIGINT) AS redundant, CAST(unique_fails AS BIGINT) AS unique_fails,
    CAST(good_lost AS BIGINT) AS good_lost, CAST(toxic_lost AS BIGINT) AS toxic_lost,
    CAST(sum(removed) OVER (PARTITION BY part, filter_order[step]) AS BIGINT) AS shapley
FROM done
"""
