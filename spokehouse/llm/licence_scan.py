"""Detect the licences declared in documents.

A trained classifier predicts a candidate family (or unknown) for each paragraph, and the candidate is confirmed
against that family's templates. Scoring is a join with the model's weights and a sum, all in DataFrame expressions.
Only in-vocabulary n-grams are shuffled, never the text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.columns import select_inputs, select_outputs
from spokehouse.llm.licence_catalog import FAMILIES
from spokehouse.llm.licence_model import (
    CLASSES,
    UNKNOWN,
    LicenceModel,
    literal_table,
    ngrams,
)
from spokehouse.llm.tasks import checkpoint_reliably


def scan_licences(
    docs: DataFrame,
    min_probability: float = 0.3,
    min_overlap: float = 0.75,
    sample_size: int = 2000,
    paragraph_break: str = "\n",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Split each row of `docs` (doc_id, text) on the regex `paragraph_break` and classify every paragraph.

    A family is a candidate if its calibrated probability is at least `min_probability`, and is confirmed if the
    paragraph contains at least `min_overlap` of the n-grams of one of its names or passages. A paragraph with no
    catalog n-grams is unknown. Training uses at most `sample_size` paragraphs of `docs`. Each output row has doc_id and:

    - licence: the most probable confirmed family (the last by name on ties), or "unknown";
    - licences: all confirmed families, sorted;
    - findings: each candidate's paragraph index (0-based), family, probability, overlap and confirmed flag.

    Each row is classified on its own text, with no length limit, so ids may be null or duplicated. Null and empty
    texts are unknown and have no findings. Empty input returns an empty result.
    """
    rows = select_inputs(docs, carry, doc_id="bigint", text="string").withColumn(
        "row_key", F.xxhash64("doc_id", "text")
    )
    paragraphs = rows.select(
        "row_key",
        F.posexplode(F.split("text", paragraph_break)).alias("place", "paragraph"),
    )
    model = LicenceModel.train(paragraphs, sample_size)

    class_probs = F.arrays_zip(
        F.lit(list(CLASSES)).alias("family"),
        F.col("probabilities").alias("probability"),
    )
    classified = model.classify(paragraphs, ["row_key", "place"]).select(
        "*", F.inline(class_probs)
    )
    candidates = classified.filter(
        (F.col("family") != UNKNOWN) & (F.col("probability") >= min_probability)
    )

    overlaps = F.transform(
        "templates",
        lambda template: F.size(F.array_intersect(template, "ngrams"))
        / F.size(template),
    )
    with_templates = candidates.join(
        F.broadcast(_build_templates(docs.sparkSession, model)), "family"
    )
    finding_struct = F.struct(
        F.col("place").alias("paragraph"),
        "family",
        F.round("probability", 4).alias("probability"),
        "overlap",
        (F.col("overlap") >= min_overlap).alias("confirmed"),
    )
    findings = with_templates.withColumn("overlap", F.array_max(overlaps)).groupBy(
        "row_key"
    )
    findings = checkpoint_reliably(
        findings.agg(F.sort_array(F.collect_list(finding_struct)).alias("findings"))
    )

    with_findings = rows.join(findings, "row_key", "left").withColumn(
        "findings", F.coalesce("findings", F.array())
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    best_match = F.array_max(
        F.arrays_zip(confirmed["probability"], confirmed["family"].alias("name"))
    )
    licence_cols = {
        "licence": F.coalesce(best_match["name"], F.lit(UNKNOWN)),
        "licences": F.sort_array(F.array_distinct(confirmed["family"])),
    }
    return select_outputs(
        with_findings.withColumns(licence_cols),
        ["doc_id", *licence_cols, "findings"],
        carry,
    )


def _build_templates(spark: SparkSession, model: LicenceModel) -> DataFrame:
    """Return one row per family, with the in-vocabulary n-grams of each of its names and passages."""
    rows = (
        {"family": name, "text": text}
        for name, family in FAMILIES.items()
        for texts in family
        for text in texts
    )
    catalog = literal_table(spark, rows, "family string, text string")
    known_ngrams = catalog.withColumn("ngram", F.explode(ngrams(F.col("text")))).join(
        model.weights, "ngram", "left_semi"
    )
    templates = known_ngrams.groupBy("family", "text").agg(
        F.collect_set("ngram").alias("template")
    )
    return templates.groupBy("family").agg(
        F.collect_list("template").alias("templates")
    )
