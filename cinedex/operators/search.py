"""Ranked search over the inverted index, for one query or many at once.

Every search is expressed as clauses, one row per (query key, field, text,
fuzzy flag). The scorer analyzes all clause texts together, expands fuzzy terms
against the field vocabularies with a deletion-neighbourhood equi-join, joins
the expansions with the postings, and scores with BM25 (k1 = 1.2, b = 0.75):

    idf   = ln(1 + (units - df + 0.5) / (df + 0.5))
    score = idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length / avg_length))

A fuzzy expansion is weighted by 1 - edits / min(len(query term), len(term)) and
uses the largest df among the query term's expansions. Unit scores (a flat
field value, or one nested entry) sum over query terms; a document's field
score is the mean over its matching units. So a single search and a batch of
thousands run the same plan; only the clause table differs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinedex.functions.stemmers import osa_distance_udf
from cinedex.functions.text import stop_words, words
from cinedex.operators.analysis import FLAT_TEXT_FIELDS, NESTED_FIELDS, field_statistics, is_flat, term_map
from cinedex.operators.joins import bounded_broadcast
from cinedex.operators.many_searches import best_hits
from cinedex.operators.ranking import top_k_per_group
from cinedex.session import materialize

K1 = 1.2
B = 0.75
MAX_EXPANSIONS = 50
# Up to so many fuzzy query terms are compared with the vocabulary directly; more are joined with it by deletion variants.
DIRECT_TERMS = 64
# Largest table of query terms that is broadcast to the postings; its join would else send every hit through the exchange.
QUERY_SIDE_ROWS = 2_000_000

CLAUSES = T.StructType([
    T.StructField("qkey", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("fuzzy", T.BooleanType()),
    T.StructField("field_order", T.IntegerType()),
])


def clauses(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A clause table from (qkey, field, text, fuzzy, field_order) tuples."""
    return spark.createDataFrame(rows, CLAUSES)


# ------------------------------------------------------------------ query analysis

def query_terms(clause_df: DataFrame, stops: list[str] | None = None) -> DataFrame:
    """(qkey, field, field_order, fuzzy, qterm, n): analyzed query terms with their multiplicity.

    Flat fields take the full chain; nested name fields take lower-cased words.
    """
    stops = stop_words() if stops is None else stops
    tokens = clause_df.select("qkey", "field", "field_order", "fuzzy",
                              F.explode(words(F.col("text"))).alias("token"))
    flat = tokens.where(is_flat(F.col("field")) & ~F.col("token").isin(*stops))
    nested = tokens.where(~is_flat(F.col("field"))).withColumn("qterm", F.col("token"))
    mapping = bounded_broadcast(term_map(flat.select("token")))
    flat = flat.join(mapping, "token").withColumnRenamed("term", "qterm")
    terms = flat.unionByName(nested)
    return terms.groupBy("qkey", "field", "field_order", "fuzzy", "qterm").agg(F.count(F.lit(1)).alias("n"))


# ------------------------------------------------------------------ fuzzy expansion

def allowed_edits(term: Column) -> Column:
    n = F.char_length(term)
    return F.when(n <= 2, 0).when(n <= 5, 1).otherwise(2)


def deletion_variants(df: DataFrame, col: str, max_deletions: Column) -> DataFrame:
    """df with (variant, d): the value of `col` and every string reached by deleting d <= 2 characters.

    Rows are generated with explode over positions, so the work stays in
    generated code; a variant reached in two ways appears twice (callers
    deduplicate their join results).
    """
    keep = df.columns
    n = F.char_length(col)
    whole = df.select(*keep, F.col(col).alias("variant"), F.lit(0).alias("d"))
    first = df.where(max_deletions >= 1).select(*keep, F.explode(F.sequence(F.lit(1), F.greatest(n, F.lit(1)))).alias("_i"))
    first = first.where(F.col("_i") <= n)
    one = first.select(*keep, F.concat(F.expr(f"substring({col}, 1, _i - 1)"), F.expr(f"substring({col}, _i + 1)"))
                       .alias("variant"), F.lit(1).alias("d"))
    second = first.where(max_deletions >= 2).select(
        *keep, "_i", F.explode(F.sequence(F.col("_i") + 1, F.greatest(n, F.col("_i") + 1))).alias("_j"))
    two = second.where(F.col("_j") <= n).select(*keep, F.concat(
        F.expr(f"substring({col}, 1, _i - 1)"), F.expr(f"substring({col}, _i + 1, _j - _i - 1)"),
        F.expr(f"substring({col}, _j + 1)")).alias("variant"), F.lit(2).alias("d"))
    return whole.unionByName(one).unionByName(two)


def fuzzy_expansions(qterms: DataFrame, vocabulary: DataFrame, max_expansions: int = MAX_EXPANSIONS) -> DataFrame:
    """(qkey, field, qterm, term, edits): the nearest vocabulary terms within the automatic edit allowance."""
    within = fuzzy_candidates(qterms, vocabulary)
    capped = top_k_per_group(within, ["field", "qterm"], [F.asc("edits"), F.asc("term")], max_expansions,
                             name="_rank", salt_key="term")
    asked = qterms.select("qkey", "field", "qterm").distinct()
    return asked.join(capped, ["field", "qterm"]).select("qkey", "field", "qterm", "term", F.col("edits").cast("int"))


def fuzzy_candidates(qterms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(field, qterm, k, term, edits): all vocabulary terms within the automatic edit allowance k.

    A term that many queries ask for in a field is compared once.

    Two strings within k edits (optimal string alignment) share a string reached
    by at most k deletions from each, so candidates come from an equi-join on
    deletion variants; the exact distance is then computed on candidates only.
    `vocabulary` holds (field, term).
    """
    q = qterms.select("field", "qterm", allowed_edits(F.col("qterm")).alias("k")).distinct()
    few = q.limit(DIRECT_TERMS + 1).collect()
    if 0 < len(few) <= DIRECT_TERMS:
        return _within_allowance(materialize(_compared_directly(few, vocabulary)))
    qv = deletion_variants(q, "qterm", F.col("k")).select("field", "qterm", "k", "variant")
    # Only terms whose length is within some query term's allowance can match: at most a row per field and length.
    lengths = q.select("field", F.explode(F.sequence(F.char_length("qterm") - F.col("k"), F.char_length("qterm") + F.col("k")))
                       .alias("length")).distinct()
    vocab = vocabulary.withColumn("length", F.char_length("term")).join(F.broadcast(lengths), ["field", "length"], "left_semi")
    # Deletion variants of one character need 2 characters left, of two characters 4, as a query term of
    # that length is allowed that many edits.
    vv = deletion_variants(vocab.select("field", "term"), "term", F.lit(2)).where(
        (F.col("d") == 0) | ((F.col("d") == 1) & (F.char_length("variant") >= 2))
        | ((F.col("d") == 2) & (F.char_length("variant") >= 4))
    ).select("field", "term", "variant", F.col("d").alias("dv"))
    cands = (vv.join(bounded_broadcast(materialize(qv)), ["field", "variant"])
             .where((F.col("dv") <= F.col("k"))
                    & (F.abs(F.char_length("term") - F.char_length("qterm")) <= F.col("k")))
             .select("field", "qterm", "k", "term").distinct())
    return _within_allowance(materialize(cands))


def _compared_directly(few: list, vocabulary: DataFrame) -> DataFrame:
    """Candidates for a handful of query terms: every vocabulary term is compared with those of fitting length.

    A swap counts as two edits here, so twice the allowance lets no candidate slip; the exact distance follows.
    """
    asked = F.array(*[F.struct(*[F.lit(row[c]).alias(c) for c in ("field", "qterm", "k")]) for row in few])

    def fits(q):
        return ((q["field"] == F.col("field")) & (F.abs(F.char_length(q["qterm"]) - F.char_length("term")) <= q["k"])
                & F.levenshtein(q["qterm"], F.col("term"), 4).between(0, 2 * q["k"]))

    found = vocabulary.select("term", F.explode(F.filter(asked, fits)).alias("q"))
    return found.select("q.field", "q.qterm", "q.k", "term").distinct()


def _within_allowance(cands: DataFrame) -> DataFrame:
    """Stored candidates with their exact distance, where it is allowed."""
    pairs = cands.select("qterm", "term").distinct()
    scored = pairs.select("qterm", "term", osa_distance_udf("qterm", "term").alias("edits"))
    return cands.join(scored, ["qterm", "term"]).where(F.col("edits") <= F.col("k"))


# ------------------------------------------------------------------ scoring

def asked_terms(clause_df: DataFrame, postings: DataFrame, stops: list[str] | None = None) -> DataFrame:
    """(qkey, field, qterm, term, edits, field_order, n), stored: the terms of all clauses, fuzzy ones expanded by the postings' vocabulary."""
    qt = materialize(query_terms(clause_df, stops))
    exact = qt.where(~F.col("fuzzy")).select("qkey", "field", "qterm", F.col("qterm").alias("term"),
                                             F.lit(0).alias("edits"))
    fuzzy_q = qt.where(F.col("fuzzy"))
    expanded = exact
    if fuzzy_q.limit(1).count() > 0:
        fuzzy_fields = fuzzy_q.select("field").distinct()
        vocabulary = postings.join(F.broadcast(fuzzy_fields), "field", "left_semi").select("field", "term").distinct()
        expanded = exact.unionByName(fuzzy_expansions(fuzzy_q, vocabulary))
    # A field that a request lists twice has its expansions once, and a score for each listing.
    return materialize(expanded.distinct().join(qt.select("qkey", "field", "qterm", "field_order", "n"),
                                                ["qkey", "field", "qterm"]))


def score_clauses(clause_df: DataFrame, postings: DataFrame, stops: list[str] | None = None,
                  with_matched: bool = False, by_unit: bool = False, statistics: DataFrame | None = None,
                  sizes: DataFrame | None = None, digits: int | None = None,
                  extra: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """(qkey, field, field_order, id, score, entries[, matched]) for every clause hit.

    With `by_unit`, a row (qkey, field, field_order, id, element, s) for every unit that a clause hits instead.

    `statistics` gives (field, units, avg_length) where they are known; `postings` then needs to hold only
    the terms of the clauses and those within their edit allowance.

    The analyzed query terms and their expansions are materialized once; the
    number of expansions bounds every query-side table, which decides whether
    those tables are broadcast.

    With `sizes` (qkey, k), the k best documents of each query by their best field instead, as `best_hits` returns
    them. This suits batches of many queries, whose hits are too many for a row each. `digits` rounds their scores,
    and `extra` adds terms and postings with weights and impacts of their own.
    """
    expanded = asked_terms(clause_df, postings, stops)
    side = F.broadcast if expanded.count() <= QUERY_SIDE_ROWS else (lambda d: d)

    needed_terms = side(expanded.select("field", "term").distinct())
    hits = postings.join(needed_terms, ["field", "term"])
    df = hits.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    fields = expanded.select("field").distinct()
    units = field_statistics(postings.join(F.broadcast(fields), "field", "left_semi")) if statistics is None else statistics
    exp = (expanded.join(side(df), ["field", "term"])
           .withColumn("df_star", F.max("df").over(_by_query_term()))
           .withColumn("weight", 1 - F.col("edits") / F.least(F.char_length("qterm"), F.char_length("term")))
           .join(F.broadcast(units), "field"))
    idf = F.log(1 + (F.col("units") - F.col("df_star") + 0.5) / (F.col("df_star") + 0.5))
    tfn = F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("length") / F.col("avg_length")))
    if sizes is not None:
        # Each listing of a field gives the same score.
        weights = (exp.dropDuplicates(["qkey", "field", "qterm", "term"]).groupBy("qkey", "field", "term")
                   .agg(F.sum(F.col("n") * F.col("weight") * idf).alias("weight")))
        impacts = postings.join(F.broadcast(units), "field").select("field", "term", "id", "element", tfn.alias("impact"))
        if extra is not None:
            weights, impacts = weights.unionByName(extra[0]), impacts.unionByName(extra[1])
        return best_hits(weights, impacts, sizes, digits)
    contrib = hits.join(side(exp.select("qkey", "field", "field_order", "qterm", "term", "n", "weight",
                                        "units", "avg_length", "df_star")), ["field", "term"])
    # The query term travels with a contribution only when matched terms are counted.
    cols = ["qkey", "field", "field_order", "id", "element"] + (["qterm"] if with_matched else [])
    contrib = contrib.select(*cols, (F.col("n") * F.col("weight") * idf * tfn).alias("s"))
    # One shuffle on (qkey, id): the unit, field and best-field aggregates that follow all group by supersets
    # of it, so none of them shuffles again.
    contrib = contrib.repartition("qkey", "id")
    keys = ["qkey", "field", "field_order", "id"]
    per_unit = contrib.groupBy(*keys, "element").agg(F.sum("s").alias("s"))
    if by_unit:
        return per_unit
    per_field = per_unit.groupBy(*keys).agg(F.avg("s").alias("score"), F.count(F.lit(1)).cast("int").alias("entries"))
    if with_matched:
        matched = contrib.groupBy(*keys).agg(F.count_distinct("qterm").cast("int").alias("matched"))
        per_field = per_field.join(matched, keys)
    return per_field


def _by_query_term():
    from pyspark.sql import Window
    return Window.partitionBy("qkey", "field", "qterm")


def best_field(scored: DataFrame) -> DataFrame:
    """Per (qkey, id): the highest field score; ties go to the earliest field."""
    best = scored.groupBy("qkey", "id").agg(
        F.max(F.struct("score", (-F.col("field_order")).alias("o"), "field")).alias("b"))
    return best.select("qkey", "id", F.col("b.score").alias("score"), F.col("b.field").alias("best_field"))


# ------------------------------------------------------------------ single searches

def _single(spark, rows):
    return clauses(spark, [("q",) + r for r in rows])


def match_query(spark: SparkSession, postings: DataFrame, field: str, text: str) -> DataFrame:
    scored = score_clauses(_single(spark, [(field, text, False, 0)]), postings, with_matched=True)
    return scored.select("id", "matched")


def bm25_ranking(spark: SparkSession, postings: DataFrame, field: str, text: str) -> DataFrame:
    if field not in FLAT_TEXT_FIELDS:
        raise ValueError("bm25_ranking scores flat text fields")
    return score_clauses(_single(spark, [(field, text, False, 0)]), postings).select("id", "score")


def fuzzy_expansion(spark: SparkSession, postings: DataFrame, field: str, text: str) -> DataFrame:
    qt = query_terms(_single(spark, [(field, text, True, 0)]))
    vocab = postings.where(F.col("field") == field).select("field", "term").distinct()
    return fuzzy_expansions(qt, vocab).select(F.col("qterm").alias("query_term"), "term", "edits")


def fuzzy_match(spark: SparkSession, postings: DataFrame, field: str, text: str) -> DataFrame:
    return score_clauses(_single(spark, [(field, text, True, 0)]), postings).select("id", "score")


def multi_match(spark: SparkSession, postings: DataFrame, fields: list[str], text: str,
                fuzzy: bool = False) -> DataFrame:
    rows = [(f, text, fuzzy, i) for i, f in enumerate(fields)]
    return best_field(score_clauses(_single(spark, rows), postings)).select("id", "score", "best_field")


def nested_match(spark: SparkSession, postings: DataFrame, path: str, text: str) -> DataFrame:
    field = f"{path}.name"
    if field not in NESTED_FIELDS:
        raise ValueError(f"{path} is not a nested path")
    return score_clauses(_single(spark, [(field, text, False, 0)]), postings).select("id", "score", "entries")


def same_entry_match(spark: SparkSession, postings: DataFrame, path: str, must: list[str]) -> DataFrame:
    """Documents with a nested entry that meets every clause at once; clauses met by different entries do not combine.

    An entry's score is the sum over its clauses, a document's the mean over its matching entries. A clause without
    terms matches nothing.
    """
    field = f"{path}.name"
    if field not in NESTED_FIELDS:
        raise ValueError(f"{path} is not a nested path")
    if not must:
        raise ValueError("give at least one clause")
    rows = [(f"c{i}", field, text, False, 0) for i, text in enumerate(must)]
    met = score_clauses(clauses(spark, rows), postings, by_unit=True)
    entries = met.groupBy("id", "element").agg(F.count(F.lit(1)).alias("met"), F.sum("s").alias("s")).where(F.col("met") == len(must))
    return entries.groupBy("id").agg(F.avg("s").alias("score"), F.count(F.lit(1)).cast("int").alias("entries"))


def bool_must(spark: SparkSession, postings: DataFrame, must: list[tuple[str, str]]) -> DataFrame:
    """Documents matching every (field, text) clause; scores add."""
    rows = [(f"c{i}", field, text, False, 0) for i, (field, text) in enumerate(must)]
    scored = score_clauses(clauses(spark, rows), postings)
    agg = scored.groupBy("id").agg(F.count_distinct("qkey").alias("_c"), F.sum("score").alias("score"))
    return agg.where(F.col("_c") == len(must)).select("id", "score")


EXACT_NAMES = {"id": "id", "title": "title.raw", "genres_names": "genres_names.raw"}


def all_fields_search(spark: SparkSession, docs: DataFrame, postings: DataFrame, text: str) -> DataFrame:
    """Hits of the text on any flat text field, or exact equality on id, title or a genre name."""
    rows = [(f, text, False, i) for i, f in enumerate(FLAT_TEXT_FIELDS)]
    analyzed = score_clauses(_single(spark, rows), postings).select("id", "field")
    value = F.lit(text)
    exact = docs.select("id", F.array_compact(F.array(
        F.when(F.col("id") == value, F.lit("id")),
        F.when(F.col("title") == value, F.lit("title.raw")),
        F.when(F.array_contains("genres_names", value), F.lit("genres_names.raw")))).alias("f"))
    exact = exact.select("id", F.explode("f").alias("field"))
    return analyzed.unionByName(exact).groupBy("id").agg(F.array_sort(F.collect_set("field")).alias("fields"))


def top_hits(scored: DataFrame, k: int = 10) -> DataFrame:
    """First k hits by score (rounded to 6 places) descending, then id; with the total before the cut."""
    rounded = scored.select("id", F.round("score", 6).alias("score"))
    total = rounded.agg(F.count(F.lit(1)).alias("total")).withColumn("_j", F.lit(1))
    first = rounded.orderBy(F.desc("score"), F.asc("id")).limit(k)
    from pyspark.sql import Window
    ranked = first.withColumn("position", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("id"))).cast("int"))
    return ranked.withColumn("_j", F.lit(1)).join(F.broadcast(total), "_j").select("id", "score", "position", "total")
