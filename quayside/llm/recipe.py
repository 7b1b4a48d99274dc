"""Production settings shared by the standalone queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.mixing import MixtureLevel, sample_mixture
from quayside.llm.quality import score_quality, train_quality_model
from quayside.llm.rows import assign_fold

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5

N_SHARDS = 40
RECORD_HEADER_BYTES = 16

# Used to derive a missing domain from the document's source. Unlisted sources default to "web".
SOURCES_BY_DOMAIN = {
    "reference": ("src10", "src11", "src12", "src13", "src14"),
    "forums": ("src15", "src16", "src17", "src18", "src19"),
}
MIXTURE_LEVELS = (
    MixtureLevel("domain", {"web": 5, "reference": 3, "forums": 2}),
    MixtureLevel("lang", {"en": 3}),
    MixtureLevel("source"),
)
MIXTURE_SHARE = 0.8
MAX_EPOCHS = 2


def is_label_held_out() -> Column:
    """Return whether a document is in the 20% holdout whose labels are reserved for evaluation."""
    return assign_fold(5).eqNullSafe(0)


def with_quality_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a quality ``score``, using good documents outside the holdout as training positives."""
    model = train_quality_model(
        docs.filter(~is_label_held_out()),
        labels.filter("quality = 1").filter(~is_label_held_out()),
    )
    return score_quality(docs, model)


def build_training_mixture(docs: DataFrame) -> DataFrame:
    """Sample the training documents, adding ``epoch`` and deriving ``domain`` where missing."""
    domain = F.lit("web")
    for name, sources in SOURCES_BY_DOMAIN.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    if "domain" in docs.columns:
        domain = F.coalesce(F.col("domain").cast("string"), domain)
    with_domain = docs.withColumn("domain", domain)
    return sample_mixture(
        with_domain, MIXTURE_LEVELS, corpus_share=MIXTURE_SHARE, max_epochs=MAX_EPOCHS
    )
