"""Quality rules whose cutoffs are chosen under a guarantee on wrongly rejected documents.

Each rule rejects a text when one of its signals exceeds a cutoff. The cutoffs come from labelled documents.
One half of them, by a hash of the id, proposes cutoffs at several levels of strictness: at level f, each
signal's cutoff is exceeded by at most a share f of the good documents. The other half, the holdout, tests the
levels. A level may be used in a stratum (a language) only if an exact binomial test shows, at a confidence
corrected for the number of levels and strata tested, that all its rules together reject less than the allowed
share of good documents. Of the levels that pass, the one with the best balance of bad documents rejected and
good documents kept is chosen. A stratum without enough evidence gets no rule at all.

Everything runs in DataFrame functions; labels and texts never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from cinedex.session import materialize

LEVELS = (0.0, 0.001, 0.005, 0.02)
SIGNALS = ("symbol_rate", "bang_rate", "dup_line_rate", "repeat_rate", "mean_word", "upper_rate")
_GAP = r"[\x20\x09-\x0D]+"


def text_statistics(docs: DataFrame) -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the rule signals added.

    Columns of these names that `docs` already has are replaced; all others are kept. Words are runs between
    white space; a null, empty or blank text has none and all its counts are 0. n_dup_lines counts lines with
    a word that equal an earlier line. n_repeat_words counts the words inside 5-word windows that occur at
    least twice in the text.
    """
    words = F.filter(F.split(F.coalesce("text", F.lit("")), _GAP), lambda w: w != "")
    lines = F.expr(r"transform(filter(split(coalesce(text, ''), '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]'), l -> xxhash64(l))")
    # A one-element array binds the hashes once, so that the lambda below does not compute them again.
    windows = F.expr("""transform(array(transform(_words, w -> xxhash64(w))), w -> transform(
        slice(w, 1, greatest(size(w) - 4, 0)),
        (h, i) -> xxhash64(h, w[i + 1], w[i + 2], w[i + 3], w[i + 4])))[0]""")
    counted = (docs.withColumn("_words", words).withColumn("_lines", lines).withColumn("_windows", windows)
               .withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
               .withColumn("n_symbols", F.coalesce(F.regexp_count("text", F.lit("[#*$%&|<>]")), F.lit(0)).cast("long"))
               .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
               .withColumn("n_repeat_words", F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), F.lit(0))
                           .otherwise(_covered("_windows")).cast("long")))
    per_word = lambda column: column / F.greatest(F.col("n_words"), F.lit(1))
    bangs = F.coalesce(F.regexp_count("text", F.lit("[!?]")), F.lit(0))
    upper = F.coalesce(F.regexp_count("text", F.lit(r"\p{Lu}\p{Lu}+")), F.lit(0))
    return (counted.withColumn("symbol_rate", per_word(F.col("n_symbols")))
            .withColumn("bang_rate", per_word(bangs))
            .withColumn("dup_line_rate", F.col("n_dup_lines") / F.greatest(F.size("_lines"), F.lit(1)))
            .withColumn("repeat_rate", per_word(F.col("n_repeat_words")))
            .withColumn("mean_word", per_word(F.col("word_chars")))
            .withColumn("upper_rate", per_word(upper))
            .drop("_words", "_lines", "_windows"))


def _covered(windows: str) -> Column:
    """How many words lie in windows whose hash occurs at least twice.

    Sorted by hash and place, equal windows are neighbours. The places of all such windows are sorted again;
    each adds the words that the one before has not covered.
    """
    return F.expr(f"""
        aggregate(
          sort_array(transform(array(sort_array(transform({windows}, (h, i) -> struct(h as h, i as i)))), s ->
            filter(zip_with(
              zip_with(s, slice(s, 2, size(s)), (x, next) -> struct(x.h as h, x.i as i, x.h <=> next.h as twice)),
              concat(array(cast(null as struct<h: bigint, i: int>)), s),
              (x, last) -> if(x.twice or x.h = last.h, x.i, null)), i -> i is not null))[0]),
          named_struct('n', 0, 'end', 0),
          (a, i) -> named_struct('n', a.n + i + 5 - greatest(i, a.end), 'end', i + 5),
          a -> a.n)""")


def base_failed() -> Column:
    """Too short, or over a fifth of the words in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def select_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """(stratum, level, cutoffs) for every stratum in which some level passes the test.

    `labelled` has a row per labelled document: doc_id, stratum, good (1 or 0) and the signals; rows with a null
    label are ignored, null strata are one stratum. Under the null hypothesis that a level rejects at least
    `max_false_rejection` of a stratum's good documents, seeing so few rejections in the holdout has a
    probability of at most (1 - confidence) / (levels x strata).
    """
    rows = materialize(labelled.where("good is not null").withColumn("holdout", F.expr("pmod(xxhash64(doc_id), 2) = 1"))
                       .withColumn("stratum", F.coalesce("stratum", F.lit(""))))
    levels = F.array(*map(F.lit, LEVELS))
    shares = F.array(*[F.lit(1 - f) for f in LEVELS])
    proposed = (rows.where("good = 1 and not holdout").groupBy("stratum")
                .agg(F.arrays_zip(levels.alias("level"), *[F.percentile(s, shares).alias(s) for s in SIGNALS]).alias("all"))
                .select("stratum", F.explode("all").alias("rule")).select("stratum", "rule.*"))
    cutoffs = F.struct(*[F.col(s) for s in SIGNALS])
    proposed = proposed.select("stratum", "level", cutoffs.alias("cutoffs"))
    tested = (rows.where("holdout").join(F.broadcast(proposed), "stratum").withColumn("out", rejects())
              .groupBy("stratum", "level", "cutoffs")
              .agg(F.sum("good").alias("n"), F.sum(F.when(F.col("out"), F.col("good")).otherwise(0)).alias("k"),
                   F.sum(F.when(F.col("out"), 1 - F.col("good")).otherwise(0)).alias("caught")))
    tests = F.greatest(F.lit(1), F.size(F.collect_set("stratum").over(Window.partitionBy()))) * len(LEVELS)
    passed = tested.withColumn("tests", tests).where(
        binomial_tail("k", "n", max_false_rejection) <= (1 - confidence) / F.col("tests"))
    best = F.max(F.struct((F.col("caught") - F.col("k")).alias("gain"), (-F.col("level")).alias("mild"), "level", "cutoffs"))
    return passed.groupBy("stratum").agg(best.alias("best")).select("stratum", "best.level", "best.cutoffs")


def rejects() -> Column:
    """Whether a row's signals exceed one of its cutoffs; false where it has none."""
    over = F.lit(False)
    for signal in SIGNALS:
        over = over | (F.col(signal) > F.col(f"cutoffs.{signal}") + 1e-9)
    return F.coalesce(over, F.lit(False))


def binomial_tail(k: str, n: str, p: float) -> Column:
    """P(X <= k) for X binomial with n trials of probability p: the exact test behind the Clopper-Pearson bound.

    The probability of k itself comes from log factorials; the terms below it follow by their ratios. Those
    more than 40 * sqrt(n) + 100 below k are under 1e-300 of the sum and are left out. If k is at least the
    expected number, the result is 1, which no test accepts.
    """
    top = f"({_log_factorial(n)} - {_log_factorial(k)} - {_log_factorial(f'({n} - {k})')})"
    return F.expr(f"""
        if({k} >= {n} * {p}D, 1D, exp({top} + {k} * ln({p}D) + ({n} - {k}) * ln(1 - {p}D)) * aggregate(
          if({k} = 0, array(), sequence(cast({k} as bigint), greatest(1L, cast({k} - 40 * sqrt({n}) - 100 as bigint)), -1L)),
          named_struct('sum', 1D, 'term', 1D),
          (a, i) -> named_struct('sum', a.sum + a.term * i / ({n} - i + 1) * {(1 - p) / p}D,
                                 'term', a.term * i / ({n} - i + 1) * {(1 - p) / p}D),
          a -> a.sum))""")


def _log_factorial(x: str) -> str:
    """ln(x!) by Stirling's series at x + 8, less the eight factors too many; correct to about 9 digits."""
    z = f"({x} + 8D)"
    extra = " + ".join(f"ln({x} + {i}D)" for i in range(1, 9))
    return (f"(({z} + 0.5D) * ln({z}) - {z} + 0.5D * ln(2D * pi()) + 1D / (12D * {z}) - 1D / (360D * pow({z}, 3))"
            f" + 1D / (1260D * pow({z}, 5)) - ({extra}))")


def judge(counted: DataFrame, labels: DataFrame, **risk: float) -> DataFrame:
    """The rows of `counted` with base_failed and kept added.

    `counted` has doc_id, lang and what text_statistics adds; it is read twice, so pass a stored table.
    `labels(doc_id, quality)` marks good (1) and bad (0) documents. The stratum is the language; unknown
    languages are one stratum. A document is kept unless a base rule or its stratum's chosen rules reject it.
    Empty tables give empty results; without labels only the base rules apply. Labels that repeat a doc_id
    count once each.
    """
    counted = counted.withColumn("base_failed", base_failed())
    marks = labels.select(F.col("doc_id").alias("_id"), F.col("quality").alias("good"))
    known = (counted.where("not base_failed").select("doc_id", F.col("lang").alias("stratum"), *SIGNALS)
             .join(marks, F.col("doc_id") == F.col("_id")))
    chosen = materialize(select_cutoffs(known, **risk).withColumnRenamed("stratum", "_stratum"))
    return (counted.join(F.broadcast(chosen), F.coalesce("lang", F.lit("")) == F.col("_stratum"), "left")
            .withColumn("kept", ~F.col("base_failed") & ~rejects()).drop("_stratum", "level", "cutoffs"))
