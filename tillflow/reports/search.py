"""Full-text search over sale details by product name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    log1p,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tillflow.functions.people import (
    AGE_GROUPS,
    GENDER_GROUPS,
    age_group,
    to_gender_group,
)
from tillflow.functions.text import has_all_tokens, search_terms, tokens
from tillflow.functions.times import parse_day
from tillflow.functions.values import read_date
from tillflow.operators.word_splitting import split_words
from tillflow.relational.joins import skew_join
from tillflow.relational.ranking import top_per_key
from tillflow.sources.folders import materialize
from tillflow.sources.keyed_tables import KeyedTable
from tillflow.sources.tables import Table

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

# Query terms of at least this length also match as substrings, at a lower weight.
PARTIAL_MATCH_LENGTH = 3
PARTIAL_MATCH_WEIGHT = 0.4

# Per-character weight of a Chinese term. A two-character word yields two unigrams and a bigram,
# whose combined weight equals that of any other word.
HAN_CHARACTER_WEIGHT = 0.25


def find_matching_sales(
    table: Table | KeyedTable, day: date | str, keyword: str
) -> DataFrame:
    """Return the day's sales whose SKU name has every keyword token; no tokens matches all."""
    return table.read([parse_day(day)]).filter(has_all_tokens("sku_name", keyword))


def search_page(
    table: Table | KeyedTable,
    skus: DataFrame,
    day: date | str,
    keyword: str,
    offset: int = 0,
    page_size: int = 10,
) -> DataFrame:
    """Paginate `find_matching_sales` by line id, adding the brand and the `total` match count."""
    if offset < 0 or page_size < 1:
        raise ValueError(
            "the offset must not be negative, and the page size must be positive"
        )
    matches = find_matching_sales(table, day, keyword)
    page = matches.orderBy("order_detail_id").offset(offset).limit(page_size)
    return (
        page.join(skus.select("sku_id", "sku_tm_id"), "sku_id", "left")
        .select(
            "order_detail_id",
            "order_id",
            "user_id",
            "sku_id",
            "user_gender",
            "user_age",
            "user_level",
            "sku_price",
            "sku_name",
            "sku_tm_id",
            "dt",
            matches.agg(count("*")).scalar().alias("total"),
        )
        .orderBy("order_detail_id")
    )


def search_shares(
    table: Table | KeyedTable, day: date | str, keyword: str
) -> DataFrame:
    """Return the count and share of all matches by age group and gender, including empty groups."""
    dimensions = {
        "age": (age_group(col("user_age")), AGE_GROUPS),
        "gender": (to_gender_group(col("user_gender")), GENDER_GROUPS),
    }
    bucket_aggs = [
        struct(
            lit(dimension).alias("dimension"),
            lit(bucket).alias("bucket"),
            count_if(bucket_col == bucket).alias("sales"),
            try_divide(count_if(bucket_col == bucket), count("*")).alias("share"),
        )
        for dimension, (bucket_col, buckets) in dimensions.items()
        for bucket in buckets
    ]
    bucket_stats = find_matching_sales(table, day, keyword).agg(
        array(bucket_aggs).alias("rows")
    )
    return bucket_stats.select(inline("rows"))


def build_keyword_index(sales: DataFrame) -> DataFrame:
    """Build an inverted index of SKU names with each token's count and first position per sale."""
    token = col("token")
    return (
        sales.withColumn("tokens", tokens("sku_name"))
        .withColumn("token", explode(array_distinct("tokens")))
        .select(
            "dt",
            "token",
            "order_detail_id",
            (size("tokens") - size(array_remove("tokens", token))).alias("occurrences"),
            array_position("tokens", token).cast("int").alias("first_position"),
        )
    )


def search_keyword_index(index: DataFrame, sales: DataFrame, keyword: str) -> DataFrame:
    """Return the `dt` and `order_detail_id` of sales that match every token of the keyword.

    The filter uses literal tokens, so predicate pushdown can skip data in a stored index sorted
    by token. `sales` is read only when the keyword has no tokens, in which case all sales match.
    """
    tokens_expr = array_distinct(tokens(lit(keyword)))
    query_tokens = (
        index.sparkSession.range(1, numPartitions=1).select(tokens_expr).first()[0]
    )
    if not query_tokens:
        return sales.select("dt", "order_detail_id")
    matches = (
        index.filter(col("token").isin(query_tokens))
        .groupBy("dt", "order_detail_id")
        .count()
    )
    return matches.filter(col("count") == len(query_tokens)).drop("count")


def _bm25(
    term_freq: Column, relative_length: Column, doc_freq: Column, doc_count: Column
) -> Column:
    """Compute one document's BM25 score for a term found in `doc_freq` of `doc_count` documents."""
    idf = log1p((doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    return idf * term_freq * (BM25_K1 + 1) / (term_freq + length_norm)


def score_sale_relevance(sales: DataFrame, keyword: str) -> DataFrame:
    """Return sales whose SKU name matches any term of the keyword, with a BM25 `score`.

    Rare terms, short names and whole-word matches score higher.
    Many sales share a name, so each distinct name is tokenized and scored only once.
    """
    term, terms = col("term"), col("terms")
    names = materialize(
        sales.filter(isnotnull("sku_name"))
        .groupBy("sku_name")
        .agg(count("*").alias("sales"))
        .withColumn("terms", search_terms("sku_name"))
    )
    doc_length = size(terms)
    doc_count, total_terms = names.agg(
        F.sum("sales"), F.sum(col("sales") * doc_length)
    ).first()

    exact_count = doc_length - size(array_remove(terms, term))
    partial_count = size(
        F.filter(terms, lambda word: word.contains(term) & (word != term))
    )
    partial_weight = when(length(term) >= PARTIAL_MATCH_LENGTH, PARTIAL_MATCH_WEIGHT)
    hits = (
        names.withColumn("term", explode(array_distinct(search_terms(lit(keyword)))))
        .withColumn(
            "frequency", exact_count + partial_count * partial_weight.otherwise(0.0)
        )
        .filter(col("frequency") > 0)
    )
    relative_length = doc_length * try_divide(lit(doc_count), lit(total_terms))
    term_score = _bm25(
        col("frequency"), relative_length, col("matching"), lit(doc_count)
    )
    weight = when(
        term.rlike(r"\p{IsHan}"), HAN_CHARACTER_WEIGHT * length(term)
    ).otherwise(1.0)
    scores = (
        skew_join(
            hits, hits.groupBy("term").agg(F.sum("sales").alias("matching")), "term"
        )
        .groupBy("sku_name")
        .agg(
            sort_array(collect_list("term")).alias("matched_terms"),
            F.round(F.sum(weight * term_score), 6).alias("score"),
        )
    )
    return skew_join(sales, scores, "sku_name")


def search_by_relevance(sales: DataFrame, keyword: str, top_n: int = 100) -> DataFrame:
    """Return the `top_n` most relevant sales with their rank in `place`; line id breaks ties."""
    sort_order = [desc("score"), col("order_detail_id")]
    top_sales = score_sale_relevance(sales, keyword).orderBy(sort_order).limit(top_n)
    return top_sales.select(
        row_number().over(Window.orderBy(sort_order)).alias("place"),
        "order_detail_id",
        "order_id",
        "dt",
        "sku_id",
        "sku_name",
        "matched_terms",
        "score",
    )


def rank_skus_per_search(
    searches: DataFrame,
    sales: DataFrame,
    sku_texts: DataFrame,
    dictionary: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Rank the `top_n` SKUs for each logged search, among those sold on the search date.

    `sku_texts` has each `sku_id`'s searchable `text`. Returns `search_id`, `place`, `sku_id`, that
    day's `sales`, the `matched_words` and their BM25 `score` over the catalogue. Keywords are
    deduplicated per date before scoring. Searches without a match produce no rows.
    """
    words = split_words(sku_texts, col("text"), dictionary)
    index = materialize(
        words.groupBy("sku_id", "word").agg(count("*").alias("frequency"))
    )
    doc_count, total_terms = index.agg(
        count_distinct("sku_id"), F.sum("frequency")
    ).first()
    doc_length = F.sum("frequency").over(Window.partitionBy("sku_id"))
    relative_length = doc_length * try_divide(lit(doc_count), lit(total_terms))
    term_scores = skew_join(index, index.groupBy("word").count(), "word").withColumn(
        "gain", _bm25(col("frequency"), relative_length, col("count"), lit(doc_count))
    )
    candidates = (
        sales.groupBy("dt", "sku_id")
        .agg(count("*").alias("sales"))
        .join(term_scores, "sku_id")
    )

    query_keys = ["dt", "keyword"]
    queries = searches.withColumn("dt", read_date("search_date"))
    query_terms = split_words(
        queries.select(query_keys).distinct(), col("keyword"), dictionary
    ).distinct()
    scored = (
        skew_join(query_terms, candidates, ["dt", "word"])
        .groupBy(*query_keys, "sku_id", "sales")
        .agg(
            sort_array(collect_list("word")).alias("matched_words"),
            F.round(F.sum("gain"), 6).alias("score"),
        )
    )
    top_skus = top_per_key(
        scored, query_keys, top_n, desc("score"), desc("sales"), "sku_id"
    )
    results = skew_join(queries, top_skus, query_keys)
    return results.select(
        "search_id", "place", "sku_id", "sales", "matched_words", "score"
    )
