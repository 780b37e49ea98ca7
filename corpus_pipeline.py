"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the input
columns and update ``n_chars`` when the text changes. Null and empty texts are treated as documents
with no words, and near-duplicate removal keeps only one of them. That stage also removes duplicate
rows. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from barloom.llm.decontamination import remove_contamination
from barloom.llm.lines import remove_common_lines
from barloom.llm.packing import MAX_PADDING, pack_documents
from barloom.llm.queries import read_table, toxicity_chain
from barloom.llm.simhash import drop_near_duplicates
from barloom.llm.toxicity import score_toxicity
from barloom.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the corpus labels."""
    scored_df = score_toxicity(
        _wrap_rows(docs), toxicity_chain(spark, sf_dir), reject=["toxic"]
    )
    return scored_df.filter("NOT toxic").select("row.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines that appear in many documents. No documents are dropped."""
    return _unwrap_rows(remove_common_lines(_wrap_rows(docs)), col("clean_text"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that are mostly contaminated."""
    decontaminated_df = remove_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_rows(decontaminated_df, col("text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents. Return each chunk's token IDs, checksum, sequence and offset."""
    chunks_df = pack_documents(docs, max_padding=MAX_PADDING).withColumn(
        "ids_crc32", crc32("ids")
    )
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select operator inputs, nesting all columns in ``row`` to avoid collisions with outputs."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _unwrap_rows(df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing its text and updating ``n_chars`` if the text changed."""
    row = col("row").withField("text", new_text)
    if "n_chars" in df.schema["row"].dataType.names:
        is_unchanged = new_text.eqNullSafe(col("row.text"))
        n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length(new_text))
        row = row.withField("n_chars", n_chars)
    return df.select(row.alias("row")).select("row.*")
