"""Association rules from frequent itemsets: which item comes with which others."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def association_rules(itemsets: DataFrame, n_baskets: int, least_percent: int = 30) -> DataFrame:
    """Rules with a confidence of at least ``least_percent`` percent.

    ``itemsets`` has all frequent itemsets (items, freq) of ``n_baskets`` baskets, as
    ``operators.train.frequent_itemsets`` gives them. Every itemset of two or more
    items gives one candidate per item: that item as the consequent, the others as the
    antecedent. The limit is tested on whole numbers, so a rule exactly at it counts.
    Returns antecedent (sorted), consequent, freq, confidence and lift.
    """
    sets = itemsets.select(F.array_sort("items").alias("items"), "freq")
    candidates = sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "freq")
    whole = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("n_antecedent"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("freq").alias("n_consequent"))
    confidence = F.col("freq") / F.col("n_antecedent")
    return (candidates.join(whole, "antecedent").where(100 * F.col("freq") >= least_percent * F.col("n_antecedent"))
            .join(single, "consequent")
            .select("antecedent", "consequent", "freq", confidence.alias("confidence"),
                    (confidence / (F.col("n_consequent") / F.lit(n_baskets))).alias("lift")))


def recommend(baskets: DataFrame, rules: DataFrame, id_col: str, items_col: str = "items") -> DataFrame:
    """Items that a basket lacks and that rules derive from what it holds.

    ``baskets`` has distinct items. Returns ``id_col``, item, confidence (the highest of
    the rules that fit) and n_rules. Rules meet baskets by the first item of their
    antecedent, and a basket that holds it is then tested for the others.
    """
    by_first = rules.select(F.col("antecedent")[0].alias("_first"), "antecedent", "consequent", "confidence")
    held = baskets.select(id_col, items_col, F.explode(items_col).alias("_first"))
    fits = (F.size(F.array_except("antecedent", items_col)) == 0) & ~F.array_contains(items_col, F.col("consequent"))
    return (held.join(by_first, "_first").where(fits).groupBy(id_col, F.col("consequent").alias("item"))
            .agg(F.max("confidence").alias("confidence"), F.count("*").alias("n_rules")))
