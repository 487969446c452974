"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

``STAGES`` names the steps.  Each takes the documents that the step before it
kept, and all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skiffle.llm.decontamination import decontaminate
from skiffle.llm.frames import documents, stored
from skiffle.llm.mixing import mix_documents, source_domain
from skiffle.llm.near_duplicates import one_of_each
from skiffle.llm.repetition import well_formed
from skiffle.llm.token_output import encode_documents
from skiffle.sources.tables import read_table


def keep_well_formed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are very short or repeat themselves."""
    return well_formed(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents to meet the target weights; one taken for two epochs is there twice."""
    return mix_documents(docs, source_domain()).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token ids, and return the index read back from them."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", keep_well_formed),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next stage reads it."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
