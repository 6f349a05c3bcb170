"""Text features: tokens, stop words, hashed term counts and TF-IDF.

The model's own MLlib stages produce the tokens and hashed counts, so the
tables here see exactly the features the classifier sees.  Sparse vectors
are unpacked to (bucket, value) pairs inside the JVM through their JSON
form; no Python runs per row.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 10_000
STOP_WORD_LOCALE = "en_US"


def default_stop_words() -> list[str]:
    """Spark's English stop-word list (181 words)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokenizer_stage(input_col: str = "clean_text", output_col: str = "words") -> Tokenizer:
    """Lower-case and split at each single ASCII white-space character.

    Leading and inner empty tokens are kept, trailing ones dropped:
    "" -> [""], " " -> [].
    """
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_words_stage(input_col: str = "words", output_col: str = "filtered",
                     stop_words: list[str] | None = None) -> StopWordsRemover:
    """Removes Spark's English stop words, ignoring case; order and repeats kept."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col,
                            stopWords=stop_words or default_stop_words(),
                            caseSensitive=False, locale=STOP_WORD_LOCALE)


def hashing_stage(input_col: str = "filtered", output_col: str = "rawFeatures",
                  num_features: int = NUM_FEATURES) -> HashingTF:
    """Term counts in ``pmod(murmur3_x86_32(utf8(term), 42), n)`` buckets."""
    return HashingTF(inputCol=input_col, outputCol=output_col,
                     numFeatures=num_features)


def token_model(stop_words: list[str] | None = None,
                num_features: int = NUM_FEATURES) -> PipelineModel:
    """Tokenizer -> stop words -> hashing, as a fitted (stateless) model."""
    return PipelineModel(stages=[tokenizer_stage(),
                                 stop_words_stage(stop_words=stop_words),
                                 hashing_stage(num_features=num_features)])


def tokenize(prepared: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """Adds ``words`` and ``filtered`` to rows with a ``clean_text`` column."""
    return PipelineModel(stages=[tokenizer_stage(),
                                 stop_words_stage(stop_words=stop_words)]
                         ).transform(prepared)


def explode_tokens(tokens: Column | str) -> Column:
    """One row per token of an array column, for use in ``select``.

    ``explode`` makes the optimiser add a ``size(array) > 0`` filter below
    the projection, which evaluates the tokenizer stages a second time per
    row; ``explode_outer`` does not (callers drop its null row).
    """
    return F.explode_outer(F.col(tokens) if isinstance(tokens, str) else tokens)


def vector_entries(vector: Column | str) -> Column:
    """array<struct<bucket:int, value:double>> of a vector's stored entries.

    Sparse vectors give their explicit entries; dense ones every position.
    """
    v = F.col(vector) if isinstance(vector, str) else vector
    parsed = F.unwrap_udt(v)
    indices = F.when(parsed["type"] == 0, parsed["indices"]).otherwise(
        F.sequence(F.lit(0), parsed["size"] - 1))
    return F.zip_with(indices, parsed["values"],
                      lambda i, x: F.struct(i.alias("bucket"), x.alias("value")))


def term_entries(rows: DataFrame, key_cols: list[str],
                 terms: Column | None = None) -> DataFrame:
    """(key..., bucket, count): one row per row and non-empty bucket.

    ``terms`` is an array<struct<bucket, value>> column; by default the
    entries of the ``rawFeatures`` vector.
    """
    terms = vector_entries("rawFeatures") if terms is None else terms
    return (rows
            .select(*key_cols, F.explode_outer(terms).alias("e"))
            .where(F.col("e").isNotNull())
            .select(*key_cols, F.col("e.bucket").alias("bucket"),
                    F.col("e.value").alias("count")))


def term_counts(prepared: DataFrame, key_cols: list[str],
                num_features: int = NUM_FEATURES,
                stop_words: list[str] | None = None) -> DataFrame:
    """(key..., bucket, count) of rows with a ``clean_text`` column."""
    hashed = token_model(stop_words, num_features).transform(
        prepared.select(*key_cols, "clean_text"))
    return term_entries(hashed, key_cols)


def token_features(split_rows: DataFrame, num_features: int = NUM_FEATURES,
                   stop_words: list[str] | None = None) -> DataFrame:
    """(Id, split, label, filtered, terms) of every prepared row.

    The shared input of the feature reports: tokens after stop words and
    their hashed counts as array<struct<bucket, value>>, computed once per
    row (the vector is unpacked here, not in every report).
    """
    return (token_model(stop_words, num_features)
            .transform(split_rows.select("Id", "split", "label", "clean_text"))
            .select("Id", "split", "label", "filtered",
                    vector_entries("rawFeatures").alias("terms")))


def counts_from_terms(features: DataFrame) -> DataFrame:
    """(Id, bucket, count) per distinct Id from rows with a ``terms`` column.

    Rows with equal Id are identical copies; ``distinct`` keeps one of each
    before its terms are unpacked, so a review is shuffled as one row.
    """
    return term_entries(features.select("Id", "terms").distinct(), ["Id"], F.col("terms"))


def hashed_term_counts(prepared: DataFrame, num_features: int = NUM_FEATURES,
                       stop_words: list[str] | None = None) -> DataFrame:
    """(Id, bucket, count) per distinct Id; rows with equal Id count once.

    Rows with equal Id are identical copies, so ``distinct`` on (Id,
    clean_text) keeps one of each.  It plans as a hash aggregate that is
    partial before the shuffle, so a heavily repeated Id costs one row per
    task; a ``first()`` per Id would instead sort every row with its text.
    """
    distinct_rows = prepared.select("Id", "clean_text").distinct()
    return term_counts(distinct_rows, ["Id"], num_features, stop_words)


def idf_from_terms(train: DataFrame, num_features: int = NUM_FEATURES,
                   terms: Column | None = None) -> DataFrame:
    """(bucket, doc_freq, idf) for every bucket from training rows' terms.

    idf = ln((N + 1) / (doc_freq + 1)), N = training rows counted with
    repeats; the same formula MLlib's ``IDF`` uses with minDocFreq 0.  A
    row lists each of its buckets once, so counting entries per bucket
    counts rows.
    """
    spark = train.sparkSession
    doc_freq = (term_entries(train, [], F.col("terms") if terms is None else terms)
                .groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq")))
    n_rows = train.agg(F.count(F.lit(1)).alias("n"))
    # Both sides are bounded by num_features rows, never by the data.
    return (spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
            .join(F.broadcast(doc_freq), "bucket", "left")
            .crossJoin(F.broadcast(n_rows))
            .select("bucket",
                    F.coalesce("doc_freq", F.lit(0)).cast("bigint").alias("doc_freq"),
                    F.log((F.col("n") + 1.0) / (F.coalesce("doc_freq", F.lit(0)) + 1.0))
                    .alias("idf")))


def idf_weights(train: DataFrame, num_features: int = NUM_FEATURES,
                stop_words: list[str] | None = None) -> DataFrame:
    """(bucket, doc_freq, idf) for every bucket, from training rows' clean text."""
    vectors = token_model(stop_words, num_features).transform(train.select("clean_text"))
    return idf_from_terms(vectors, num_features, vector_entries("rawFeatures"))


def tfidf_vectors(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """(Id, bucket, weight = count * idf); zero weights are kept.

    The idf table has one row per bucket, a size fixed by the feature width,
    so it is broadcast.
    """
    return (counts.join(F.broadcast(idf.select("bucket", "idf")), "bucket")
            .select("Id", "bucket", (F.col("count") * F.col("idf")).alias("weight")))


def token_buckets(tokens: DataFrame, token_col: str = "token",
                  num_features: int = NUM_FEATURES) -> DataFrame:
    """Adds ``bucket``: the hashed bucket of a single token, as HashingTF puts it."""
    one = tokens.withColumn("_one", F.array(F.col(token_col)))
    hashed = hashing_stage("_one", "_vec", num_features).transform(one)
    return hashed.withColumn("bucket", vector_entries("_vec")[0]["bucket"]).drop("_one", "_vec")


def token_occurrences(tokenized: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """(token, occurrences, bucket) of every distinct token."""
    per_token = (tokenized.select(explode_tokens("filtered").alias("token"))
                 .where(F.col("token").isNotNull())
                 .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))
    return token_buckets(per_token, "token", num_features)


def bucket_collisions(tokenized: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Buckets shared by two or more distinct tokens, with total occurrences."""
    return (token_occurrences(tokenized, num_features)
            .groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("distinct_tokens"),
                 F.sum("occurrences").alias("occurrences"))
            .where(F.col("distinct_tokens") >= 2))


def top_terms(tokenized: DataFrame, k: int = 20) -> DataFrame:
    """Per label the k tokens in most rows, ties by token; rank 1..k.

    A token counts once per row.  The rank filter is planned as a partial
    top-k per partition before the shuffle (window group limit), so no task
    holds a label's whole vocabulary.
    """
    from pyspark.sql import Window
    doc_tokens = (tokenized
                  .select("label", explode_tokens(F.array_distinct("filtered")).alias("token"))
                  .where(F.col("token").isNotNull())
                  .groupBy("label", "token").agg(F.count(F.lit(1)).alias("doc_count")))
    w = Window.partitionBy("label").orderBy(F.desc("doc_count"), F.asc("token"))
    return (doc_tokens.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("label", "rank", "token", "doc_count"))


def approx_distinct_terms(tokenized: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per label, a HyperLogLog++ estimate of the distinct filtered tokens."""
    return (tokenized.select("label", explode_tokens("filtered").alias("token"))
            .where(F.col("token").isNotNull())
            .groupBy("label")
            .agg(F.approx_count_distinct("token", rsd).cast("double").alias("distinct_terms")))


def approx_length_quantiles(tokenized: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per label: row count and approximate p50 / p90 / p99 filtered length."""
    q = F.percentile_approx(F.size("filtered"), [0.5, 0.9, 0.99], accuracy)
    return (tokenized.groupBy("label")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("label", "rows",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99")))


def complaint_terms(complaints: DataFrame, k: int = 10) -> DataFrame:
    """Per product the k tokens that stand out most among its negative reviews.

    ``complaints`` has a row per review with ``ProductId`` and ``filtered``.  A token
    stands out by the share of the product's reviews that hold it, less its share
    over all products; only more than that counts.  Shares are compared as whole
    numbers over a common denominator, so ties are exact and go to the smaller token.
    """
    from pyspark.sql import Window
    products = complaints.groupBy("ProductId").agg(F.count(F.lit(1)).alias("complaints"))
    total = products.agg(F.sum("complaints").alias("total"))
    found = (complaints.select("ProductId", explode_tokens(F.array_distinct("filtered")).alias("token"))
             .where("token <> ''").groupBy("ProductId", "token").agg(F.count(F.lit(1)).alias("reviews")))
    overall = found.groupBy("token").agg(F.sum("reviews").alias("overall"))
    whole = "decimal(19,0)"
    rows = (found.join(products, "ProductId").join(overall, "token").crossJoin(F.broadcast(total))
            .withColumn("more", F.col("reviews").cast(whole) * F.col("total").cast(whole)
                        - F.col("overall").cast(whole) * F.col("complaints").cast(whole)))
    best = Window.partitionBy("ProductId").orderBy(F.desc("more"), "token")
    return (rows.where("more > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("ProductId", "rank", "token", "complaints", "reviews",
                    (F.col("reviews") / F.col("complaints")).alias("share"),
                    (F.col("overall") / F.col("total")).alias("overall_share")))


def file_frequencies(train: DataFrame, file_col: str) -> DataFrame:
    """(file, bucket, doc_freq): training rows with a term in each bucket, per file.

    Bucket -1 counts all training rows of the file.
    """
    terms = term_counts(train, [file_col]).select(file_col, "bucket")
    return (terms.unionByName(train.select(file_col, F.lit(-1).alias("bucket")))
            .groupBy(file_col, "bucket").agg(F.count(F.lit(1)).alias("doc_freq")))


def idf_from_frequencies(frequencies: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """(bucket, doc_freq, idf) of every bucket, from the frequencies of all files."""
    sums = frequencies.groupBy("bucket").agg(F.sum("doc_freq").alias("doc_freq"))
    n = F.coalesce(F.max(F.when(F.col("bucket") == -1, F.col("doc_freq"))), F.lit(0)).alias("n")
    # Both sides are bounded by the number of buckets.
    return (frequencies.sparkSession.range(num_features).select(F.col("id").cast("int").alias("bucket"))
            .join(F.broadcast(sums), "bucket", "left").crossJoin(F.broadcast(sums.agg(n)))
            .withColumn("doc_freq", F.coalesce("doc_freq", F.lit(0)))
            .select("bucket", "doc_freq", F.log((F.col("n") + 1.0) / (F.col("doc_freq") + 1.0)).alias("idf")))
