"""Compare a lake's language and toxicity labels with the lexicon baseline, before or after switching to models."""

from __future__ import annotations

from pyspark.sql.functions import avg, col, struct, when

from postlake.learning.evaluation import binary_classification_metrics
from postlake.operators.language import UNKNOWN, with_language
from postlake.operators.lexicon import Lexicon
from postlake.operators.toxicity import with_toxicity
from postlake.plans.refresh import Lake
from postlake.plans.reporting import Report, report
from postlake.storage import ScratchDir


def compare_with_word_lists(lake: Lake, markers: Lexicon, terms: Lexicon) -> Report:
    """Measure agreement between the stored labels and lexicon-based labels for the same texts.

    ``language_agreement`` covers only posts whose language the markers detect; ``toxicity_agreement`` covers all
    posts. Toxic posts are rare, so the stored score's ROC AUC, precision and recall against the lexicon label are
    more informative. A metric with no applicable posts is ``None``.
    """
    posts = lake.curated.read().select(
        "post_id", "content", col("detected_language").alias("stored_language")
    )
    language = col("detected_language")
    baseline = with_toxicity(
        with_language(posts, "content", markers), "content", terms
    ).select(
        "post_id",
        when(language != UNKNOWN, language == col("stored_language")).alias(
            "same_language"
        ),
        col("is_toxic").alias("listed_toxic"),
    )
    comparison = baseline.join(
        lake.features.read().select("post_id", "toxicity_score", "is_toxic"), "post_id"
    )
    agreement_expr = struct(
        avg(col("same_language").cast("int")).alias("language_agreement"),
        avg((col("is_toxic") == col("listed_toxic")).cast("int")).alias(
            "toxicity_agreement"
        ),
    )
    with ScratchDir(posts.sparkSession, "agreement") as scratch:
        comparison, agreement = scratch.save_measured(
            comparison.drop("post_id"), agreement_expr
        )
        metrics = binary_classification_metrics(
            comparison, "toxicity_score", "listed_toxic"
        )
    post_count = metrics.pop("examples")
    return report(
        "agreement",
        posts=post_count,
        **agreement.asDict(),
        **{f"toxicity_{name}": metrics[name] for name in metrics},
    )
