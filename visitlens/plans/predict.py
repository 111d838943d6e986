"""Suggest categories for hosts no rule matches, learned from the hosts rules do match.

A multinomial naive Bayes model over host tokens, computed entirely with
Spark aggregations and joins:

* tokens of a host: its dot-separated labels (``h:news``), and the words of the
  URL paths (``p:read``) and page titles (``t:scores``) seen on it, each counted
  once per host;
* training hosts: distinct log hosts with a rule category;
* per category: the log prior and Laplace-smoothed log likelihoods of tokens.

A host's score for a category is its prior plus the likelihoods of its
tokens in the vocabulary. Categories come from the rule file, so per-host
score arrays are bounded by the number of categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators.classify import attach_categories
from visitlens.operators.parse import parse_clicks, with_host
from visitlens.operators.rules import RuleSet
from visitlens.plans.inputs import open_tables
from visitlens.session import materialized

# Added to every count of a token in a category.
SMOOTHING = 0.1
_WORD = r"[\p{L}\p{N}]+"


def host_facts(click_lines: DataFrame, rule_set: RuleSet) -> DataFrame:
    """``(host, category, match_kind, token, lines)``: every token of each host, and on how many lines.

    Users are tokens too (``u:<uid>``), one for each line, so that one pass
    over the log also yields the lines and users of a host.
    """
    parsed = with_host(parse_clicks(click_lines, keep=())).where(F.col("host").isNotNull())
    marked = lambda mark, words: F.transform(words, lambda word: F.concat(F.lit(mark), word))
    path = F.regexp_extract("url", r"^[^/]*//[^/]*/([^?#]*)", 1)
    words = lambda text: F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))
    tokens = F.concat(
        F.array(F.concat(F.lit("u:"), "uid")),
        F.array_distinct(
            F.concat(
                marked("h:", F.filter(F.split("host", r"\."), lambda label: label != "")),
                marked("p:", words(path)),
                marked("t:", words(F.coalesce("title", F.lit("")))),
            )
        ),
    )
    counted = parsed.select("host", F.explode(tokens).alias("token")).groupBy("host", "token").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return materialized(attach_categories(counted, rule_set))


def _words_of(facts: DataFrame) -> DataFrame:
    return facts.where(~F.col("token").startswith("u:")).select("host", "token")


def _hosts_of(facts: DataFrame) -> DataFrame:
    """``(host, category, match_kind, lines, users)``."""
    return facts.where(F.col("token").startswith("u:")).groupBy("host", "category", "match_kind").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("users")
    )


def _logsumexp(scores: Column) -> Column:
    top = F.array_max(scores)
    return top + F.log(F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + F.exp(s - top)))


def train_and_predict(tokens: DataFrame, labels: DataFrame, targets: DataFrame) -> DataFrame:
    """Fit on ``labels(host, category)`` and score ``targets(host)``; returns ``(host, category, probability)``."""
    train = tokens.join(labels, "host")
    priors = labels.groupBy("category").agg(F.count(F.lit(1)).alias("_hosts"))
    # Read several times below: computed once and written to the checkpoint folder.
    counts = materialized(train.groupBy("category", "token").agg(F.count(F.lit(1)).alias("_n")))
    vocabulary = train.select("token").distinct()
    vocab_size = vocabulary.agg(F.count(F.lit(1))).scalar()
    per_category = counts.groupBy("category").agg(F.sum("_n").alias("_total"))
    total_hosts = priors.agg(F.sum("_hosts")).scalar()
    categories = priors.join(per_category, "category", "left").select(
        "category",
        (F.log(F.col("_hosts")) - F.log(total_hosts)).alias("log_prior"),
        (F.log(F.lit(SMOOTHING)) - F.log(F.coalesce("_total", F.lit(0)) + SMOOTHING * vocab_size)).alias("unseen"),
    )
    # log p(t|c) = log(n + s) - log(N_c + s V); its gain over an unseen token of c is log(n / s + 1).
    stats = counts.select("token", "category", F.log(F.col("_n") / SMOOTHING + 1).alias("gain"))
    target_tokens = targets.select("host").join(tokens, "host").join(vocabulary, "token")
    # A host has few labels but any number of words: the words of a kind share one vote.
    kind = F.substring("token", 1, 2)
    votes = target_tokens.groupBy("host", kind.alias("_kind")).agg((1 / F.count(F.lit(1))).alias("_vote"))
    votes = votes.withColumn("_vote", F.when(F.col("_kind") == "h:", 1.0).otherwise(F.col("_vote")))
    target_tokens = target_tokens.withColumn("_kind", kind).join(votes, ["host", "_kind"])
    known = target_tokens.groupBy("host").agg(F.sum("_vote").alias("n_known"))
    gains = target_tokens.join(stats, "token").groupBy("host", "category").agg(
        F.sum(F.col("gain") * F.col("_vote")).alias("gain")
    )
    gain_maps = gains.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("category", "gain"))).alias("_g"))

    category_rows = categories.agg(F.sort_array(F.collect_list(F.struct("category", "log_prior", "unseen"))).alias("c"))
    scored = (
        targets.select("host")
        .join(known, "host", "left")
        .join(gain_maps, "host", "left")
        .withColumn("_cats", category_rows.select("c").scalar())
    )
    n = F.coalesce(F.col("n_known"), F.lit(0.0))
    scores = F.transform(
        "_cats",
        lambda c: F.struct(
            (c["log_prior"] + n * c["unseen"] + F.coalesce(F.element_at(F.col("_g"), c["category"]), F.lit(0.0))).alias("score"),
            c["category"].alias("category"),
        ),
    )
    ranked = scored.select("host", F.sort_array(scores, asc=False).alias("_s"))
    values = F.transform("_s", lambda s: s["score"])
    return ranked.select(
        "host",
        F.get("_s", 0)["category"].alias("category"),
        F.exp(F.get("_s", 0)["score"] - _logsumexp(values)).alias("probability"),
    )


def predict_host_category(click_lines: DataFrame, rule_set: RuleSet) -> DataFrame:
    """``(host, category, probability, lines, users)`` for every log host no rule classifies."""
    facts = host_facts(click_lines, rule_set)
    hosts = _hosts_of(facts)
    labels = hosts.where(F.col("category").isNotNull()).select("host", "category")
    targets = hosts.where(F.col("category").isNull()).select("host", "lines", "users")
    predicted = train_and_predict(_words_of(facts), labels, targets)
    return predicted.join(targets, "host").select("host", "category", "probability", "lines", "users")


def held_out_accuracy(click_lines: DataFrame, rule_set: RuleSet, folds: int = 5) -> DataFrame:
    """Accuracy on hosts held out of training (one fold in ``folds``, by host hash), next to the accuracy
    of always guessing the most common training category.

    Only hosts with an exact rule are tested: those of a wildcard rule share
    its stem with training hosts, which hosts without a rule never do.
    """
    facts = host_facts(click_lines, rule_set)
    labelled = materialized(_hosts_of(facts).where(F.col("category").isNotNull()))
    held_out = F.pmod(F.xxhash64("host"), F.lit(folds)) == 0
    train = labelled.where(~held_out).select("host", "category")
    test = labelled.where(held_out & (F.col("match_kind") == "exact")).select("host", F.col("category").alias("truth"))
    predicted = train_and_predict(_words_of(facts), train, test.select("host"))
    majority = train.groupBy("category").count().orderBy(F.desc("count"), "category").limit(1).select("category").scalar()
    return predicted.join(test, "host").agg(
        F.avg((F.col("category") == F.col("truth")).cast("double")).alias("accuracy"),
        F.avg((F.col("truth") == majority).cast("double")).alias("majority_accuracy"),
        F.count(F.lit(1)).alias("held_out_hosts"),
    )


def run_predict_host_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    return predict_host_category(t.clicks("line"), t.rules())
