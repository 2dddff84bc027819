"""Document quality scoring from text and source site, using hierarchical empirical Bayes.

A classifier computes evidence (a log-likelihood ratio) for each text. Its probabilities are summed
per site to give soft counts of passing documents, which update a hierarchy of beta priors: the
corpus pass rate is the prior for each host, and the host's posterior is the prior for its paths.
Shrinkage at each level is estimated from the between-site variance, so a sparse site stays close to
its parent. The path's posterior is then used as the prior for the document's own evidence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
)

from riskloom.llm.classifier import MAX_EXAMPLES, fit_classifiers, with_evidence
from riskloom.llm.corpus import DOC_KEY, select_keyed_texts, anti_join_on_doc_key
from riskloom.operators.hot_keys import join_materialized
from riskloom.scratch import materialize

QUALITY_THRESHOLD = 0.5

# Minimum and maximum prior strength per level, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1e6)
_SITE_KEY = ("host", "path")


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = QUALITY_THRESHOLD,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the pass probability per criterion and a ``keep`` flag for each row of ``docs``.

    ``labels`` has ``doc_id`` and one boolean column per criterion, true for documents that pass.
    Classifiers train on at most ``max_examples`` labels, while site priors use all documents. For
    a criterion ``c`` the result has ``c_evidence`` (a log-likelihood ratio), ``c_prior`` (the
    site's leave-one-out posterior) and ``c_probability``. A document is kept if all of its
    probabilities are greater than or equal to ``threshold``.

    Null texts are treated as empty, and long texts are not truncated. Null hosts and paths form
    their own groups. Rows with null ids and duplicate rows are scored normally, and other columns
    are ignored. With no labels, every probability is 0.5. Empty ``docs`` gives an empty result.
    """
    classifiers = fit_classifiers(docs, labels, max_examples)
    texts = select_keyed_texts(docs, "doc_id", host.alias("host"), path.alias("path"))
    scored = materialize(with_evidence(texts, list(classifiers.values())))
    probabilities = [
        _sigmoid(col("evidence")[index] + classifier.base_log_odds)
        for index, classifier in enumerate(classifiers.values())
    ]
    sites, priors = compute_site_priors(scored, probabilities)

    score_cols = {}
    for index, (criterion, prior) in enumerate(zip(classifiers, priors, strict=True)):
        evidence = col("evidence")[index]
        score_cols[f"{criterion}_evidence"] = evidence
        score_cols[f"{criterion}_prior"] = prior
        score_cols[f"{criterion}_probability"] = _sigmoid(
            evidence + log(prior / (1 - prior))
        )
    min_probability = array_min(
        array(*(f"{criterion}_probability" for criterion in classifiers))
    )
    return (
        join_materialized(scored, sites, _SITE_KEY, DOC_KEY)
        .withColumns(score_cols)
        .select(
            *DOC_KEY,
            "doc_id",
            *_SITE_KEY,
            *score_cols,
            (min_probability >= threshold).alias("keep"),
        )
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that :func:`score_quality` keeps, preserving all columns.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    return anti_join_on_doc_key(
        docs, score_quality(docs, labels, host, path, threshold).filter("NOT keep")
    )


def compute_site_priors(
    scored: DataFrame, probabilities: Sequence[Column]
) -> tuple[DataFrame, list[Column]]:
    """Return materialized soft counts per host and path, and a prior expression per criterion.

    The expressions must be evaluated on scored rows joined to the counts.
    """
    indices = range(len(probabilities))

    def sum_elementwise(name: str) -> Column:
        return array(*(F.sum(col(name)[index]) for index in indices))

    path_stats = materialize(
        scored.groupBy(*_SITE_KEY).agg(
            count("*").alias("path_docs"),
            array(*map(F.sum, probabilities)).alias("path_passing"),
            array(*(F.sum(p * p) for p in probabilities)).alias("squares"),
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.sum("path_docs").alias("host_docs"),
            sum_elementwise("path_passing").alias("host_passing"),
        )
    )
    sites = materialize(join_materialized(path_stats, host_stats, ["host"], ["path"]))
    return sites, [_prior(sites, index, probabilities[index]) for index in indices]


def _prior(sites: DataFrame, criterion_index: int, doc_probability: Column) -> Column:
    """Return the path's posterior mean, excluding the current document to avoid double counting."""
    pass_rate, host_strength, path_strength = _estimate_hyperparameters(
        sites, criterion_index
    )

    def update_prior(prior: Column, strength: float, level: str) -> Column:
        n_passing = col(f"{level}_passing")[criterion_index] - doc_probability
        n_docs = col(f"{level}_docs") - 1
        return (n_passing + prior * strength) / (n_docs + strength)

    posterior = update_prior(
        update_prior(lit(pass_rate), host_strength, "host"), path_strength, "path"
    )
    return least(greatest(posterior, lit(1e-9)), lit(1 - 1e-9))


def _estimate_hyperparameters(
    sites: DataFrame, criterion_index: int
) -> tuple[float, float, float]:
    """Estimate the corpus pass rate and the host and path prior strengths using nested ANOVA."""
    n_docs = col("path_docs").cast("double")
    n_passing = col("path_passing")[criterion_index]
    host_share = n_docs / col("host_docs")
    terms = {
        "docs": n_docs,
        "paths": lit(1),
        "hosts": host_share,
        "passing": n_passing,
        "doc_squares": col("squares")[criterion_index],
        "path_squares": n_passing * n_passing / n_docs,
        "host_squares": n_passing
        * col("host_passing")[criterion_index]
        / col("host_docs"),
        "path_in_host": n_docs * host_share,
        "path_sizes": n_docs * n_docs,
        "host_sizes": n_docs * col("host_docs"),
    }
    totals = sites.agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    ).first()
    if not totals.docs:
        return 0.5, *_PRIOR_STRENGTH_BOUNDS
    pass_rate = (totals.passing + 1) / (totals.docs + 2)

    def estimate_variance(sum_squares: float, divisor: float) -> float:
        return max(sum_squares, 0) / divisor if divisor > 1e-6 else 0.0

    def to_prior_strength(variance: float) -> float:
        lower, upper = _PRIOR_STRENGTH_BOUNDS
        return (
            min(max(pass_rate * (1 - pass_rate) / variance - 1, lower), upper)
            if variance
            else upper
        )

    residual_variance = estimate_variance(
        totals.doc_squares - totals.path_squares, totals.docs - totals.paths
    )
    path_variance = estimate_variance(
        totals.path_squares
        - totals.host_squares
        - (totals.paths - totals.hosts) * residual_variance,
        totals.docs - totals.path_in_host,
    )
    host_variance = estimate_variance(
        totals.host_squares
        - totals.passing**2 / totals.docs
        - (totals.hosts - 1) * residual_variance
        - (totals.path_in_host - totals.path_sizes / totals.docs) * path_variance,
        totals.docs - totals.host_sizes / totals.docs,
    )
    return pass_rate, to_prior_strength(host_variance), to_prior_strength(path_variance)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
