"""Corpus jobs of the English/Russian analysis chain and the inverted index.

Chain for flat text fields: words -> lower-case -> stop words removed ->
Porter stem and possessive strip -> Snowball Russian stem for Cyrillic terms.
Nested name fields (genres.name, directors.name, ...) keep lower-cased words.

The stemmers never run per token occurrence: reports and query texts stem their
distinct words, and postings stem each word once per task, where the documents
are, and count terms there too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinedex.functions.stemmers import counted_terms_udf, english_stem_udf, russian_stem_udf
from cinedex.functions.text import russian_stop_words, stop_words, words, words_of_list
from cinedex.operators.ranking import top_k_per_group
from cinedex.session import materialize as materialize_df

FLAT_TEXT_FIELDS = ["title", "description", "filmwork_type", "genres_names", "directors_names", "actors_names",
                    "writers_names"]
FLAT_LIST_FIELDS = {"genres_names", "directors_names", "actors_names", "writers_names"}
NESTED_PATHS = ["genres", "directors", "actors", "writers"]
NESTED_FIELDS = [f"{p}.name" for p in NESTED_PATHS]
ALL_FIELDS = FLAT_TEXT_FIELDS + NESTED_FIELDS

_LATIN = r"\p{IsLatin}"
_CYRILLIC = r"\p{IsCyrillic}"


def _unit(field: str, element: Column, tokens: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), element.cast("int").alias("element"), tokens.alias("tokens"))


def _entry_unit(field: str):
    def build(e, i):
        return _unit(field, i, words(e["name"]))
    return build


def field_units(docs: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """(id, field, element, tokens): one row per flat field value or nested entry, tokens in order."""
    fields = ALL_FIELDS if fields is None else fields
    parts = []
    for f in fields:
        if f in FLAT_LIST_FIELDS:
            parts.append(F.array(_unit(f, F.lit(0), words_of_list(F.col(f)))))
        elif f in FLAT_TEXT_FIELDS:
            parts.append(F.array(_unit(f, F.lit(0), words(F.col(f)))))
        elif f in NESTED_FIELDS:
            path = f.split(".")[0]
            entries = F.coalesce(F.col(path), F.array())
            parts.append(F.transform(entries, _entry_unit(f)))
        else:
            raise ValueError(f"unknown text field {f}")
    return docs.select("id", F.explode(F.concat(*parts)).alias("u")).select(
        "id", "u.field", "u.element", "u.tokens")


def corpus_tokens(docs: DataFrame, fields: list[str] | None = None) -> DataFrame:
    units = field_units(docs, fields)
    return units.select("id", "field", "element", F.posexplode("tokens").alias("position", "token")).select(
        "id", "field", "element", F.col("position").cast("int"), "token")


def is_flat(field: Column) -> Column:
    return field.isin(*FLAT_TEXT_FIELDS)


def stopword_filter(tokens: DataFrame, stops: list[str] | None = None) -> DataFrame:
    """Drop stop words from flat-field tokens; nested name tokens pass unchanged."""
    stops = stop_words() if stops is None else stops
    return tokens.where(~(is_flat(F.col("field")) & F.col("token").isin(*stops)))


def english_stems(vocabulary: DataFrame) -> DataFrame:
    """(token, term) for distinct tokens; the stemmer runs only on tokens with a Latin letter."""
    latin = vocabulary.where(F.col("token").rlike(_LATIN)).select("token", english_stem_udf("token").alias("term"))
    other = vocabulary.where(~F.col("token").rlike(_LATIN)).select("token", F.col("token").alias("term"))
    return latin.unionByName(other)


def russian_stems(terms: DataFrame, ru_stops: list[str] | None = None) -> DataFrame:
    """(term_in, term) for distinct terms holding a Cyrillic letter and not a Russian stop word."""
    ru_stops = russian_stop_words() if ru_stops is None else ru_stops
    cyr = terms.where(F.col("term_in").rlike(_CYRILLIC) & ~F.col("term_in").isin(*ru_stops))
    return cyr.select("term_in", russian_stem_udf("term_in").alias("term"))


def term_map(tokens: DataFrame, ru_stops: list[str] | None = None) -> DataFrame:
    """(token, term): the full flat-field chain for each distinct token.

    The Russian stemmer runs on the English stemmer's output in the same stage,
    for terms holding a Cyrillic letter and not a Russian stop word.
    """
    ru_stops = russian_stop_words() if ru_stops is None else ru_stops
    en = english_stems(tokens.select("token").distinct())
    russian = F.col("term").rlike(_CYRILLIC) & ~F.col("term").isin(*ru_stops)
    return en.select("token", F.when(russian, russian_stem_udf("term")).otherwise(F.col("term")).alias("term"))


def analyzed_units(docs: DataFrame, fields: list[str] | None = None, stops: list[str] | None = None) -> DataFrame:
    """Units with stop words removed from flat fields: (id, field, element, tokens, length)."""
    stops = stop_words() if stops is None else stops
    units = field_units(docs, fields)
    # `isin` over literals compiles to a hash-set lookup per token.
    kept = F.when(is_flat(F.col("field")), F.filter("tokens", lambda t: ~t.isin(*stops))).otherwise(F.col("tokens"))
    return units.select("id", "field", "element", kept.alias("tokens")).withColumn("length", F.size("tokens"))


def term_postings(docs: DataFrame, fields: list[str] | None = None, stops: list[str] | None = None,
                  materialize: bool = True, keep: bool = True) -> DataFrame:
    """(field, term, id, element, tf, length) for every term occurrence group.

    A unit's terms are stemmed and counted where the unit is, so nothing is shuffled. With `materialize`, the
    postings are checkpointed, so later scans (statistics, searches) never re-run tokenization or the stemmers.
    Callers that write the result themselves pass keep=False, which leaves the checkpoint out.
    """
    counted = counted_terms_udf(russian_stop_words())
    units = analyzed_units(docs, fields, stops).where("length > 0")
    terms = units.select("id", "field", "element", "length", F.explode(counted("tokens", is_flat(F.col("field")))).alias("t"))
    out = terms.select("field", "t.term", "id", "element", "t.tf", "length")
    return materialize_df(out) if materialize and keep else out


def term_statistics(postings: DataFrame) -> DataFrame:
    """Document frequency per (field, term); a unit is an (id, element) pair."""
    return postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))


def _units_by_length(postings: DataFrame) -> DataFrame:
    """(field, length, units): how many units of each length a field has.

    The term frequencies of a unit add up to its length, so units are counted without telling them apart.
    """
    return postings.groupBy("field", "length").agg((F.sum("tf") / F.col("length")).cast("long").alias("units"))


def field_statistics(postings: DataFrame) -> DataFrame:
    """(field, units, avg_length) from all postings of the fields."""
    return _units_by_length(postings).groupBy("field").agg(
        F.sum("units").alias("units"), (F.sum(F.col("units") * F.col("length")) / F.sum("units")).alias("avg_length"))


def top_terms_per_field(stats: DataFrame, k: int = 100) -> DataFrame:
    ranked = top_k_per_group(stats, ["field"], [F.desc("df"), F.asc("term")], k, name="rank", salt_key="term")
    return ranked.select("field", "term", "df", "rank")


def distinct_terms_estimate(postings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct terms per field (HyperLogLog++) and the exact count of units."""
    # The term frequencies of a unit add up to its length, so its shares add up to one; decimals do so in any order.
    share = (F.col("tf") / F.col("length")).cast("decimal(28,18)")
    return postings.groupBy("field").agg(F.approx_count_distinct("term", rsd).alias("terms"),
                                         F.round(F.sum(share)).cast("long").alias("units"))


def write_postings(postings: DataFrame, path: str) -> None:
    postings.write.mode("overwrite").partitionBy("field").parquet(path)
