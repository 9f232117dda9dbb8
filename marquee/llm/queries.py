"""Jobs that run each operator with production settings on a directory containing `documents` and `labels`.

The jobs return one summary row per document. For texts, spans, token ids or files, call the operators directly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    bpe,
    language_model,
    licences,
    mixing,
    quality,
    secret_scan,
    sharding,
    simhash,
    spot_signatures,
    toxicity,
)
from marquee.llm.corpus import fold_id, read_documents, read_labels
from marquee.llm.ordering import with_running_totals
from marquee.llm.unigrams import unigram_scores
from marquee.operators.joins import with_join_hint
from marquee.session import reliable_checkpoint

N_SHARDS = 8
SOURCE_WEIGHTS = [5, 2, 1]
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
TOXICITY_TEST_FOLD, LANGUAGE_TEST_FOLD = 0, 1
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def declared_licences(spark: SparkSession, source: str) -> DataFrame:
    """List each document's confirmed licence families and count the notices that need manual review."""
    docs = read_documents(spark, source)
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    spans = F.transform(
        "notices",
        lambda notice: F.concat_ws(
            ":", notice["family"], notice["start"], notice["end"]
        ),
    )
    return licences.scan_licences(docs, licences.fit_licence_model(docs)).select(
        "doc_id",
        F.array_join(F.sort_array(F.array_distinct(confirmed["family"])), ",").alias(
            "licences"
        ),
        F.array_min(confirmed["probability"]).alias("probability"),
        F.size("notices").alias("n_notices"),
        (F.size("notices") - F.size(confirmed)).alias("n_unconfirmed"),
        F.array_join(spans, ",").alias("spans"),
    )


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    return simhash.near_duplicates(read_documents(spark, source))


def spot_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents that share at least 80% of their spot signatures."""
    return spot_signatures.cluster_duplicates(read_documents(spark, source))


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Count and locate the secrets in each document; base_sha256 is a hash of the regex-matched spans."""
    docs = read_documents(spark, source)
    detections = secret_scan.find_secrets(
        docs, train_randomness_model(docs), whole_assignments=True
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    *pattern_kinds, model_kind = secret_scan.SECRET_KINDS
    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(model_kind)).cast("long").alias(f"n_{model_kind}"),
    )


def shard_slots(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size."""
    sharded = sharding.assign_shards(read_documents(spark, source), N_SHARDS)
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix, along with its source's target."""
    return plan_standard_mix(read_documents(spark, source)).report()


def language_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with context-mixing and unigram models, both trained on four of the five folds."""
    docs = read_documents(spark, source)
    held_out = fold_id() == LANGUAGE_TEST_FOLD
    model = language_model.train_mixer(docs.where(~held_out))
    scored = unigram_scores(
        docs,
        docs.where(~held_out),
        mixer=language_model.score_head_events(spark, model),
    )
    base_columns = "n_tokens", "n_known", "train_tokens", "base_score"
    partial_scores = scored.select(
        "doc_id", held_out.alias("held_out"), *base_columns, "mixer"
    )
    return language_model.with_log_likelihood(partial_scores, "mixer", model)


def token_digests(spark: SparkSession, source: str) -> DataFrame:
    """Round-trip each document through BPE and return its token count and hashes of the ids and decoded text."""
    vocabulary = bpe.BpeVocabulary.load(RANK_FILE)
    return bpe.encode(read_documents(spark, source), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2(vocabulary.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity; held_out marks the fold excluded from training."""
    docs = read_documents(spark, source)
    scored = toxicity.score_toxicity(
        docs, train_toxicity_model(docs, read_labels(spark, source))
    )
    return scored.select(
        "doc_id",
        (fold_id() == TOXICITY_TEST_FOLD).alias("held_out"),
        "score",
        "predicted",
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Flag each document as kept or rejected, using cutoffs that reject at most 5% of good documents per language."""
    return quality.check_quality(
        read_documents(spark, source), read_labels(spark, source)
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Classifier:
    """Train the classifier on four of the five folds. Negative labels are used only to estimate the class prior."""
    docs, labels = (df.where(fold_id() != TOXICITY_TEST_FOLD) for df in (docs, labels))
    n_toxic, n_labelled = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    positives = docs.join(
        with_join_hint(labels.where("toxic = 1").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return toxicity.fit_toxicity_model(
        positives, docs, prior=(n_toxic + 0.1) / (n_labelled + 1)
    )


def train_randomness_model(docs: DataFrame) -> secret_scan.RandomnessModel:
    """Train a model to distinguish random keys from the words and identifiers in this corpus."""
    return secret_scan.fit_randomness_model(secret_scan.build_labelled_tokens(docs))


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the corpus in at most two epochs. Weights cycle 5, 2, 1 by source name, nulls last."""
    sizes = mixing.compute_document_sizes(docs)
    sources = mixing.source_sizes(sizes).withColumn("unnamed", F.isnull("source"))
    ranked = with_running_totals(sources, ["unnamed", "source"], rank=F.lit(1))
    weight = F.get(
        F.lit(SOURCE_WEIGHTS), ((F.col("rank") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    )
    budget = BUDGET_SHARE * (sizes.agg(F.sum("size")).first()[0] or 0)
    return mixing.plan_mix(
        sizes,
        reliable_checkpoint(ranked.select("source", weight.alias("weight"))),
        budget,
        MAX_EPOCHS,
    )
