"""Convert a raw corpus to token ids: drop toxic and duplicate documents, redact secrets, mix sources, tokenize.

Each stage fits any model it needs on its own input, and its output is written before the next
stage reads it. Null texts are treated as empty, extra columns pass through to the last stage, and
an empty corpus produces an empty result.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, queries, secret_scan, simhash, toxicity
from marquee.llm.corpus import read_documents, read_labels
from marquee.session import build_session, get_checkpoint_dir
from marquee.sources.files import HadoopFileSystem


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents flagged by a model trained on the labels in `source`. Without toxic labels, keep all rows."""
    return toxicity.drop_toxic_documents(
        docs, queries.train_toxicity_model(docs, read_labels(spark, source))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and deduplicate repeated rows."""
    return simhash.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Redact secrets and recompute n_chars. No rows are dropped, and a null text has a null length."""
    redacted = secret_scan.redact_secrets(docs, queries.train_randomness_model(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Resample to the standard source mix. Each document appears zero, one or two times with its original id."""
    return queries.plan_standard_mix(docs).documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Return doc_id, token ids, token count and the decoded text's SHA-256 for every row, including duplicates."""
    vocabulary = bpe.BpeVocabulary.load(queries.RANK_FILE)
    summary = {
        "n_tokens": F.size("ids").cast("long"),
        "decoded_sha256": F.sha2(vocabulary.decode(F.col("ids")), 256),
    }
    return bpe.encode(docs, vocabulary).withColumns(summary)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    resume: str | None = None,
) -> DataFrame:
    """Run the stages on the documents in `source` and return the final stage's output.

    Each stage writes to its own subdirectory of `output`, a new directory that is under the checkpoint one by default.
    `resume` is the output directory of an interrupted run. If set, only stages after its last completed one are run.
    """
    output = output or f"{get_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    n_done = _count_completed_stages(spark, resume) if resume else 0
    docs = (
        spark.read.parquet(f"{resume}/{STAGES[n_done - 1][0]}")
        if n_done
        else read_documents(spark, source)
    )
    for name, stage in STAGES[n_done:]:
        stage(spark, docs, source).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def _count_completed_stages(spark: SparkSession, output: str) -> int:
    """Count a run's completed stages. A partially written stage lacks the _SUCCESS marker Spark writes on commit."""
    fs = HadoopFileSystem(spark, output)
    if not fs.exists(output):
        raise FileNotFoundError(f"There is no run to resume in {output}.")
    return max(
        (
            n
            for n, (name, _) in enumerate(STAGES, 1)
            if fs.exists(f"{output}/{name}/_SUCCESS")
        ),
        default=0,
    )


def main() -> None:
    """Run the pipeline from the command line or from spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result of each stage"
    )
    parser.add_argument(
        "--resume",
        metavar="FOLDER",
        help="output of a stopped run, to go on after its last stage",
    )
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.source, args.output, args.resume)


if __name__ == "__main__":
    main()
