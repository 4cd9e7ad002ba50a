"""Quality rules with robust multivariate outliers, in DataFrame functions throughout.

Each text gets plain counts (words, symbols, repeated lines and word windows). Texts that break a
fixed rule fail. The others are held against their own kind: for every language and source (or,
where these have few texts, for the language or for all texts), the minimum covariance determinant gives a centre and spread that outliers cannot shift, and a text
whose transformed counts lie too far out by Mahalanobis distance is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.llm.corpus import SPACES, frequent_keys, join_by_key, stored

#: Transformed counts, and the least spread each is given, so that a count which is nearly
#: always zero does not reject every text where it is not.
SCALES = {"log_words": 0.5, "word_length": 0.1, "symbols": 0.05, "dup_lines": 0.05, "repeats": 0.1}
#: Share of rows that the estimate rests on, and the factor that makes the covariance of that
#: share consistent for normal data in five dimensions.
CORE_SHARE, CORE_FACTOR = 0.75, 1.41
#: Squared distance beyond which a text is rejected (one normal text in some 25,000 lies beyond),
#: and the rows a group needs for an estimate of its own.
FARTHEST, LEAST_ROWS = 28.0, 50

_NAMES = list(SCALES)
_SIZE = len(_NAMES)


def text_counts(documents: DataFrame) -> DataFrame:
    """``documents`` with its ``text`` replaced by counts, all long.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``, lines
    with a word that equal an earlier line; ``n_repeat_words``, words in three-word windows that
    occur twice or more. Windows are told apart by 64 bits of a hash.
    """
    trimmed = F.btrim("text", F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t\n\x0b\f\r]+"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = documents.select(
        "*", words.alias("_words"), lines.alias("_lines"), F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).alias("_symbols")
    ).drop("text")
    # Sorting the windows' hashes, each with the window's place, brings equal ones together.
    window = "xxhash64(_words[i], _words[i + 1], _words[i + 2])"
    counted = counted.select(
        *(c for c in counted.columns if c not in ("_words", "_lines", "_symbols")),
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("_symbols").cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            f"""if(size(_words) < 3, array(), sort_array(transform(sequence(0, size(_words) - 3),
            i -> struct({window} AS hash, bigint(i) AS place))))"""
        ).cast("array<struct<hash: bigint, place: bigint>>").alias("_sorted"),
    )
    repeated = """filter(_sorted, (x, i) -> (i > 0 and x.hash = _sorted[greatest(i - 1, 0)].hash)
        or (i < size(_sorted) - 1 and x.hash = _sorted[least(i + 1, size(_sorted) - 1)].hash))"""
    counted = counted.withColumn("_places", F.expr(f"sort_array(transform({repeated}, x -> x.place))"))
    # Each repeated window covers three words, less what the window before it covers.
    covered = "aggregate(_places, named_struct('n', 0L, 'last', -3L), (s, p) -> named_struct('n', s.n + least(3L, p - s.last), 'last', p), s -> s.n)"
    return counted.withColumn("n_repeat_words", F.expr(covered)).drop("_sorted", "_places")


def transformed(counts: DataFrame) -> DataFrame:
    """``counts`` with the columns of SCALES: logarithms and square roots of shares.

    Every text is taken to have a hundred plain words of five letters besides its own, which
    steadies the shares of short texts.
    """
    words = F.col("n_words") + 100
    return counts.withColumns(
        {
            "log_words": F.log1p("n_words"),
            "word_length": F.log((F.col("word_chars") + 500) / words),
            "symbols": F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 500)),
            "dup_lines": F.sqrt(F.col("n_dup_lines") / words),
            "repeats": F.sqrt(F.col("n_repeat_words") / words),
        }
    )


def factored(groups: DataFrame) -> DataFrame:
    """Replace covariance columns ``c<i><j>`` by those of its Cholesky factor, ``l<i><j>``.

    Written out in column expressions, a step for each column of the factor, so that any number
    of groups is factored where its rows are.
    """
    for j in range(_SIZE):
        square = F.col(f"c{j}{j}") - sum((F.col(f"l{j}{k}") ** 2 for k in range(j)), F.lit(0.0))
        groups = groups.withColumn(f"l{j}{j}", F.sqrt(F.greatest(square, F.lit(1e-9))))
        below = {
            f"l{i}{j}": (F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0)))
            / F.col(f"l{j}{j}")
            for i in range(j + 1, _SIZE)
        }
        groups = groups.withColumns(below) if below else groups
    return groups.drop(*(f"c{i}{j}" for i in range(_SIZE) for j in range(i + 1)))


def squared_distance() -> Column:
    """Squared Mahalanobis distance of a row joined to its group's centre and factor."""
    solved: list[Column] = []
    for i, name in enumerate(_NAMES):
        gap = F.col(name) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * solved[k] for k in range(i)), F.lit(0.0))
        solved.append(gap / F.col(f"l{i}{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def robust_groups(rows: DataFrame, group: str, large: list) -> DataFrame:
    """Centre ``m<i>`` and Cholesky factor ``l<i><j>`` of each group with enough rows.

    Starts from medians and median deviations, then repeats the concentration step: keep the
    nearest CORE_SHARE of each group and take their mean and covariance. The determinant falls
    with each step; the loop ends when no group's falls by a hundredth any more. All sums are
    combined before they are shuffled, and the rows of the ``large`` groups are joined where they
    lie, so one large group is no burden.
    """

    def spread(i: int, j: int, value: Column) -> Column:
        return value + F.lit(SCALES[_NAMES[i]] ** 2 if i == j else 0.0)

    medians = rows.groupBy(group).agg(
        F.count("*").alias("rows"), *(F.percentile_approx(name, 0.5, 1000).alias(f"m{i}") for i, name in enumerate(_NAMES))
    )
    medians = medians.where(F.col("rows") >= LEAST_ROWS).drop("rows")
    deviations = join_by_key(rows, medians, group, large).groupBy(group).agg(
        *(F.percentile_approx(F.abs(F.col(name) - F.col(f"m{i}")), 0.5, 1000).alias(f"d{i}") for i, name in enumerate(_NAMES))
    )
    diagonal = {
        f"c{i}{j}": spread(i, j, (1.4826 * F.col(f"d{i}")) ** 2 if i == j else F.lit(0.0))
        for i in range(_SIZE)
        for j in range(i + 1)
    }
    estimate = medians.join(deviations, group).withColumns(diagonal).drop(*(f"d{i}" for i in range(_SIZE)))
    estimate = stored(factored(estimate).withColumn("size", F.lit(None).cast("double")), "robust-start")
    while True:
        near = join_by_key(rows, estimate, group, large).select(group, *_NAMES, squared_distance().alias("_distance"))
        cut = near.groupBy(group).agg(F.percentile_approx("_distance", CORE_SHARE, 1000).alias("_cut"))
        core = join_by_key(near, cut, group, large).where("_distance <= _cut")
        moments = core.groupBy(group).agg(
            *(F.avg(name).alias(f"m{i}") for i, name in enumerate(_NAMES)),
            *(
                spread(i, j, CORE_FACTOR * F.covar_pop(_NAMES[i], _NAMES[j])).alias(f"c{i}{j}")
                for i in range(_SIZE)
                for j in range(i + 1)
            ),
        )
        size = sum((F.log(f"l{i}{i}") for i in range(_SIZE)), F.lit(0.0))
        before = estimate.select(group, F.col("size").alias("_before"))
        estimate = factored(moments).withColumn("size", size).join(before, group)
        estimate = stored(estimate, "robust-step")
        if not estimate.where("_before is null or size < _before - 0.01").limit(1).count():
            return estimate.drop("size", "_before")
        estimate = estimate.drop("_before")


def chosen_groups(rows: DataFrame) -> DataFrame:
    """For each ``_own`` group the ``_group`` it is held against, and ``_used``, all that its rows are part of.

    ``_groups`` of a row are its own and ever wider ones. The first with LEAST_ROWS texts that
    passed is taken, or its own if none has.
    """
    sizes = rows.groupBy("_groups").agg(F.count_if(~F.col("base_failed")).alias("_rows"))
    wider = stored(sizes.select(F.col("_groups")[0].alias("_own"), "_rows", F.posexplode("_groups").alias("_step", "_group")), "group-sizes")
    often = frequent_keys(wider, "_group")
    enough = wider.groupBy("_group").agg((F.sum("_rows") >= LEAST_ROWS).alias("_enough"))
    first = F.min_by("_group", F.when(F.col("_enough"), F.col("_step")))
    taken = join_by_key(wider, enough, "_group", often).groupBy("_own").agg(first.alias("_group"))
    taken = stored(taken.withColumn("_group", F.coalesce("_group", "_own")), "taken-groups")
    wanted = taken.select("_group").distinct().withColumn("_wanted", F.lit(True))
    used = join_by_key(wider, wanted, "_group", often).groupBy("_own").agg(F.collect_list("_group").alias("_used"))
    return taken.join(used, "_own")


def judged(documents: DataFrame, groups: list[str]) -> DataFrame:
    """Counts and verdict of each row of ``documents``: ``base_failed`` and ``kept``.

    A text fails with under 50 words or with more than half of its words in repeated windows. A
    text that passes is kept unless it lies farther than FARTHEST from the centre of the texts
    with its values of ``groups`` that passed. Where these are fewer than LEAST_ROWS, the last of
    ``groups`` is left out, then the one before it, up to all texts; only a corpus with fewer
    texts than that rejects none. A null counts as a value of its own. ``documents`` must have a
    ``text`` without nulls.
    """
    widths = range(len(groups), -1, -1)
    keys = [F.to_json(F.struct(F.lit(n).alias("_width"), *(F.col(name) for name in groups[:n]))) for n in widths]
    counts = transformed(text_counts(documents.withColumn("_groups", F.array(*keys)).drop(*groups)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = counts.select("*", failed.alias("base_failed"), F.col("_groups")[0].alias("_own"))
    rows = stored(rows, "text-counts")
    chosen = stored(chosen_groups(rows), "chosen-groups")
    rows = join_by_key(rows.drop("_groups"), chosen, "_own", frequent_keys(rows, "_own"), "left").drop("_own")
    rows = stored(rows, "grouped-counts")
    passed = rows.where("not base_failed").select(F.explode("_used").alias("_group"), *_NAMES)
    large = sorted({*frequent_keys(rows, "_group"), *frequent_keys(passed, "_group")})
    robust = robust_groups(passed, "_group", large)
    inside = F.coalesce(squared_distance() <= FARTHEST, F.lit(True))
    verdict = join_by_key(rows.drop("_used"), robust, "_group", large, "left").withColumn("distance", squared_distance())
    return verdict.withColumn("kept", ~F.col("base_failed") & inside).drop("_group", *_NAMES, *robust.columns)
