"""Run each corpus operator on the full ``documents``, ``labels`` and ``embeddings`` tables in ``data_dir``.

Models are trained on three quarters of the documents and score all of them. The remaining quarter
is marked ``held_out``, so that their accuracy can be measured.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, size

from ledgerlight.llm.jaccard.join import find_near_duplicate_groups
from ledgerlight.llm.language_id import LanguageProfiles
from ledgerlight.llm.line_dedup import dedup_lines
from ledgerlight.llm.mixing import allocate_word_budgets
from ledgerlight.llm.multi_index import MultiIndex
from ledgerlight.llm.pieces.codec import encode_pieces
from ledgerlight.llm.production import (
    COUNTING_TOKENIZER,
    PIECE_MODEL,
    MIX_CONFIG,
    read_table,
    get_tokenizer_path,
)
from ledgerlight.llm.quality_classifier import score_quality
from ledgerlight.llm.quality_rules import evaluate_quality_rules
from ledgerlight.llm.token_counts import count_tokens
from ledgerlight.llm.toxicity import Lexicon

CONTEXT_TOKENS = 1024
GOOD_FROM, TOXIC_FROM = 0.7, 0.3
QUERY_EVERY, NEIGHBOURS = 20, 20


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates: five-word shingles, Jaccard similarity from 0.75."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATES_SQL = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), numbered AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
    ), shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM numbered
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place <= greatest(n_words - 4, 1)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), pairs AS (
        SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS (
        SELECT pairs.doc_id, other_id
        FROM pairs JOIN sizes a ON a.doc_id = pairs.doc_id JOIN sizes b ON b.doc_id = other_id
        WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
    ), reach AS (
        SELECT doc_id, doc_id AS reached FROM sizes
        UNION
        SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached
    )
    SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the length, repetition and perplexity rules, and report any rejection reason."""
    return evaluate_quality_rules(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product, excluding self, for each vector id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return MultiIndex.build(vectors).search(
        vectors.where(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 1,024-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document would be labelled high quality."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "quality"),
    )
    return _to_predictions(scores, GOOD_FROM)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate word budgets for a mix 1.5 times the size of the corpus, with at most two epochs per document."""
    return allocate_word_budgets(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of at least three lines or 200 bytes from each text, and count the removed lines."""
    n_lines = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, run: acc + run["last"] - run["first"] + 1,
    )
    result = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return result.select("row.doc_id", "text", n_lines.alias("n_removed_lines"))


DEDUPLICATED_LINES_SQL = r"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    ), filled AS (
        SELECT doc_id, number, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
        FROM lines WHERE content != ''
    ), onward AS (
        SELECT doc_id, number, list(content) OVER ahead AS contents, list(number) OVER ahead AS numbers FROM filled
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    ), repeats AS (
        SELECT doc_id, number AS first_line, numbers[n] AS last_line
        FROM (SELECT *, generate_subscripts(contents, 1) AS n FROM onward)
        WHERE n = 3 OR strlen(array_to_string(contents[:n], '')) >= 200
        QUALIFY row_number() OVER (PARTITION BY contents[:n] ORDER BY doc_id, number) > 1
    ), deleted AS (
        SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS gone FROM repeats
    ), kept AS (
        SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text,
               count(gone) AS n_removed_lines
        FROM lines LEFT JOIN deleted USING (doc_id, number) GROUP BY doc_id
    )
    SELECT doc_id, kept.text, coalesce(n_removed_lines, 0) AS n_removed_lines
    FROM documents LEFT JOIN kept USING (doc_id)
"""


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document from its text alone."""
    docs = read_table(spark, data_dir, "documents")
    return LanguageProfiles.fit(docs.where(~_is_held_out())).predict(
        docs, keep=["doc_id", _is_held_out()]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document would be labelled toxic."""
    docs = read_table(spark, data_dir, "documents")
    return _to_predictions(
        Lexicon()
        .fit(docs, _read_training_labels(spark, data_dir, "toxic"))
        .score(docs),
        TOXIC_FROM,
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(PIECE_MODEL),
        verify=True,
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def _read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .where(~_is_held_out())
        .select("doc_id", col(column).alias("label"))
    )


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        _is_held_out(),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )
