"""Market baskets, frequent itemsets, association rules and per-tier recommendations.

Baskets are sparse arrays (one row per invoice), never a dense invoice × product
matrix. Frequent items are numbered; they, their pairs and triples are counted directly. Larger
itemsets come from Spark MLlib's parallel FP-Growth over baskets cut down to items in frequent triples, run
at a threshold just below the exact integer minimum count and then filtered on that
count, so "support >= min_support" holds in exact arithmetic. MLlib's own rule
generator keeps single-item consequents only; here every split of an itemset
into antecedent and consequent is a pair of numbers: each itemset has a key, the
exclusive or of its items' hashes, so that the keys of all its subsets follow by
doubling and both halves of a rule are looked up by number. Item arrays and text
order belong to the itemsets, of which there are far fewer than rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.operators.ordering import exact_min_count, with_positions
from clientele.session import output_dir

DEFAULT_MIN_SUPPORT = 0.01
#: Rules that one task makes out of its itemsets, roughly.
RULES_A_TASK = 2_000_000
#: Triples counted directly at most; where more are possible, FP-Growth finds them.
COUNTED_TRIPLES = 1_000_000


def baskets(lines: DataFrame, item: str = "stock_code", by: Sequence[str] = ("invoice",),
            n_tasks: int | None = None) -> DataFrame:
    """One row per invoice: ``items`` = ascending array of the items whose summed
    quantity on the invoice is positive (empty when none is). Other columns than the
    invoice can tell baskets apart, named in ``by``. ``n_tasks`` fixes the number of
    tasks; by default Spark takes as few as the data's size asks for."""
    # Dealt out by basket, lines are shuffled once for both groupings.
    dealt = lines.select(*by, item, "quantity").repartition(*([n_tasks] if n_tasks else []), *by)
    per_item = dealt.groupBy(*by, item).agg(F.sum("quantity").alias("_q"))
    return per_item.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.when(F.col("_q") > 0, F.col(item)))).alias("items"))


def basket_sizes(b: DataFrame) -> DataFrame:
    """Distinct products per basket."""
    return b.select("invoice", F.size("items").cast("int").alias("n_items"))


def item_basket_counts(b: DataFrame) -> DataFrame:
    """Baskets containing each product."""
    return (b.select(F.explode("items").alias("stock_code"))
            .groupBy("stock_code").agg(F.count(F.lit(1)).alias("n_invoices")))


def itemset_lower_bound(b: DataFrame, min_count: int) -> int:
    """A proven lower bound on the number of frequent itemsets, from one aggregate.

    Every non-empty subset of a basket that occurs at least ``min_count`` times (as
    the same item set) is frequent; with ``min_count`` 1 that is every basket. The
    bound is 2^k − 1 for the largest such basket of k items.
    """
    repeated = (b.where(F.size("items") > 0).groupBy("items").count()
                .where(F.col("count") >= min_count))
    largest = repeated.agg(F.max(F.size("items"))).collect()[0][0]
    return 0 if largest is None else 2 ** int(largest) - 1


def item_pairs(b: DataFrame) -> DataFrame:
    """Every pair ``x`` < ``y`` of the items of each ``basket``, whose ``items`` are distinct and sorted."""
    return b.select("basket", "items", F.posexplode("items").alias("_at", "x")).select(
        "basket", "x", F.explode(F.slice("items", F.col("_at") + 2, F.size("items"))).alias("y"))


def closing_items(pairs: DataFrame) -> DataFrame:
    """Per frequent pair ``x`` < ``y`` the later items that form frequent pairs with both, as ``closing``."""
    with_x = pairs.select("x", F.col("y").alias("z"))
    with_y = pairs.select(F.col("x").alias("y"), F.col("y").alias("z"))
    return pairs.select("x", "y").join(with_x, "x").where("z > y").join(with_y, ["y", "z"]).groupBy("x", "y").agg(
        F.collect_list("z").alias("closing"))


def item_triples(b: DataFrame, closing: DataFrame) -> DataFrame:
    """The triples ``x`` < ``y`` < ``z`` of each ``basket`` that :func:`closing_items` allows."""
    pairs = b.select("basket", "items", F.posexplode("items").alias("_at", "x")).select(
        "basket", "items", "x", F.explode(F.slice("items", F.col("_at") + 2, F.size("items"))).alias("y"))
    return pairs.join(F.broadcast(closing), ["x", "y"]).select(
        "basket", "x", "y", F.explode(F.array_intersect("closing", "items")).alias("z"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own and read from there: a later plan doesn't contain its steps again."""
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_baskets(members: DataFrame, columns: list[str]) -> DataFrame:
    """Per ``basket`` the sorted items of its itemsets, given in ``columns``, where a larger itemset can be left."""
    return members.groupBy("basket").agg(F.sort_array(F.array_distinct(F.concat(
        *[F.collect_set(c) for c in columns]))).alias("items")).where(F.size("items") > len(columns))


def larger_itemsets(common: DataFrame, pairs: DataFrame, min_count: int, num_partitions: int | None) -> list[DataFrame]:
    """Tables of ``items`` and ``freq``: the itemsets of three and more items that at least ``min_count`` baskets hold.

    Larger sets consist of frequent pairs, and those beyond three items of frequent triples, so
    baskets are cut down to items that form one.
    """
    closing = stored(closing_items(pairs), "closing_items")
    possible = closing.agg(F.sum(F.size("closing"))).collect()[0][0]
    if not possible:
        return []
    found, counted = [], 2
    if possible <= COUNTED_TRIPLES:
        triples = stored(item_triples(common, closing).groupBy("x", "y", "z").agg(F.count(F.lit(1)).alias("freq")).where(
            F.col("freq") >= min_count), "item_triples")
        found, counted = [triples.select(F.array("x", "y", "z").alias("items"), "freq")], 3
        # A set of four items has four triples, all of them frequent.
        if triples.count() < 4:
            return found
        members = item_triples(common, closing).join(
            F.broadcast(triples.select("x", "y", "z")), ["x", "y", "z"], "left_semi")
    else:
        members = item_pairs(common).join(F.broadcast(pairs.select("x", "y")), ["x", "y"], "left_semi")
    left = stored(cut_baskets(members, ["x", "y", "z"][:counted]), "cut_baskets")
    n_left = left.count()
    if n_left >= min_count:
        fp = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n_left, minConfidence=1.0)
        if num_partitions:
            fp = fp.setNumPartitions(num_partitions)
        found.append(fp.fit(left.select("items")).freqItemsets.where(
            (F.col("freq") >= min_count) & (F.size("items") > counted)).select("items", "freq"))
    return found


def frequent_itemsets(b: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT,
                      n_baskets: int | None = None, num_partitions: int | None = None,
                      max_itemsets: int | None = None, max_size: int | None = None
                      ) -> tuple[DataFrame, int]:
    """All itemsets contained in at least ``min_support`` of the baskets (empty
    baskets count in the total). Returns (itemsets, n_baskets) with columns
    itemset, itemset_size, n_baskets, support. With ``max_itemsets``, mining is refused
    before it starts if :func:`itemset_lower_bound` exceeds it; the default is no limit.
    ``max_size`` asks for itemsets of at most so many items (at least 2); the default is all."""
    b = b.select("items").persist(StorageLevel.MEMORY_AND_DISK)
    n = b.count() if n_baskets is None else n_baskets
    spark = b.sparkSession
    schema = "itemset array<string>, itemset_size int, n_baskets bigint, support double"
    if n == 0:
        return spark.createDataFrame([], schema), 0
    min_count = max(1, exact_min_count(min_support, n))
    if max_itemsets is not None:
        bound = itemset_lower_bound(b, min_count)
        if bound > max_itemsets:
            raise ValueError(
                f"at least {bound} itemsets reach the minimum count {min_count} of {n} baskets, "
                f"more than max_itemsets={max_itemsets}; raise min_support or max_itemsets")
    # At most the mean basket's items (or pairs) divided by the support are frequent, however many baskets there are.
    # Numbered before the items are spread out, or each item would get a number of its own.
    numbered = b.withColumn("basket", F.monotonically_increasing_id())
    whole = numbered.select("basket", F.explode(F.array_distinct("items")).alias("x"))
    singles = stored(with_positions(whole.groupBy("x").agg(F.count(F.lit(1)).alias("freq")).where(
        F.col("freq") >= min_count).persist(StorageLevel.MEMORY_AND_DISK), ["x"], out="number"), "items")
    # From here on an item is its place among the frequent ones: numbers are compared and grouped faster than text.
    common = stored(whole.join(F.broadcast(singles.select("x", F.col("number").cast("int"))), "x").groupBy("basket").agg(
        F.sort_array(F.collect_list("number")).alias("items")), "common_items")
    pairs = stored(item_pairs(common).groupBy("x", "y").agg(F.count(F.lit(1)).alias("freq")).where(
        F.col("freq") >= min_count), "item_pairs")
    found = singles.select(F.array(F.col("number").cast("int")).alias("items"), "freq").union(
        pairs.select(F.array("x", "y"), "freq"))
    if max_size is None or max_size > 2:
        for larger in larger_itemsets(common, pairs, min_count, num_partitions):
            found = found.union(larger if max_size is None else larger.where(F.size("items") <= max_size))
    names = singles.agg(F.sort_array(F.collect_list(F.struct("number", "x"))).alias("names"))
    found = found.crossJoin(F.broadcast(names)).select(
        F.transform("items", lambda number: F.get("names", number)["x"]).alias("items"), "freq")
    sets = found.select(
        F.array_sort("items").alias("itemset"),
        F.size("items").cast("int").alias("itemset_size"),
        F.col("freq").cast("bigint").alias("n_baskets"),
        (F.col("freq") / F.lit(float(n))).alias("support"))
    # Every use of a mined table would mine again.
    return stored(sets, "itemsets"), n


def rule_count(itemsets: DataFrame) -> int:
    """Number of rules the itemsets expand to: Σ (2^k − 2) over sizes k >= 2."""
    rows = itemsets.where(F.col("itemset_size") >= 2).groupBy("itemset_size").count().collect()
    return sum((2 ** int(r[0]) - 2) * int(r[1]) for r in rows)


def _subset_keys(items: Column) -> Column:
    """Keys of all subsets of an array of items; bit i of a position stands for item i."""
    return F.aggregate(
        items, F.array(F.lit(0).cast("bigint")),
        lambda keys, item: F.concat(keys, F.transform(keys, lambda k: k.bitwiseXOR(F.xxhash64(item)))))


def numbered_itemsets(itemsets: DataFrame) -> DataFrame:
    """The itemsets with ``key`` and ``text_rank``, their place by comma-joined text."""
    keyed = (itemsets.withColumn("_text", F.array_join("itemset", ","))
             .withColumn("key", F.aggregate("itemset", F.lit(0).cast("bigint"),
                                            lambda k, item: k.bitwiseXOR(F.xxhash64(item)))))
    keyed = keyed.persist(StorageLevel.MEMORY_AND_DISK)
    return with_positions(keyed, ["_text", "key"], out="text_rank").drop("_text")


def rule_numbers(numbered: DataFrame) -> DataFrame:
    """Every split of every itemset of size >= 2, as numbers only: the keys and text ranks
    of both halves and the measures. Mirror rules get the same lift to the last digit."""
    masks = F.posexplode(_subset_keys(F.col("itemset"))).alias("_mask", "a_key")
    split = (numbered.where(F.col("itemset_size") >= 2)
             .select("itemset_size", F.col("key").alias("_union"), F.col("n_baskets").alias("_n_union"),
                     "support", masks)
             .where((F.col("_mask") > 0) & (F.col("_mask") < F.expr("shiftleft(1, itemset_size) - 1")))
             .withColumn("c_key", F.col("_union").bitwiseXOR(F.col("a_key"))))
    halves = [numbered.select(F.col("key").alias(f"{h}_key"), F.col("text_rank").alias(f"{h}_text"),
                              F.col("n_baskets").alias(f"_n_{h}"), F.col("support").alias(f"{h}_support"))
              for h in "ac"]
    joined = split.join(halves[0], "a_key").join(halves[1], "c_key")
    n = F.round(F.col("_n_union") / F.col("support"))
    confidence = F.col("support") / F.col("a_support")
    return joined.select(
        "a_key", "c_key", "a_text", "c_text", "a_support", "c_support", "support",
        confidence.alias("confidence"),
        (F.col("_n_union") * n / (F.col("_n_a") * F.col("_n_c"))).alias("lift"),
        (F.col("support") - F.col("a_support") * F.col("c_support")).alias("leverage"),
        F.when(F.col("_n_union") == F.col("_n_a"), F.lit(float("inf")))
        .otherwise((F.lit(1.0) - F.col("c_support")) / (F.lit(1.0) - confidence)).alias("conviction"))


def with_items(rules: DataFrame, numbered: DataFrame, *extra: str) -> DataFrame:
    """Rules with their item arrays in place of keys."""
    ante, cons = (numbered.select(F.col("key").alias(f"{h}_key"), F.col("itemset").alias(name))
                  for h, name in (("a", "antecedents"), ("c", "consequents")))
    return rules.join(ante, "a_key").join(cons, "c_key").select(
        "antecedents", "consequents", F.col("a_support").alias("antecedent_support"),
        F.col("c_support").alias("consequent_support"), "support", "confidence", "lift",
        "leverage", "conviction", *extra)


def association_rules(itemsets: DataFrame, max_rules: int | None = None) -> DataFrame:
    """Every rule A → C from every itemset of size >= 2 (A, C non-empty, disjoint,
    A ∪ C the itemset), with support, confidence, lift, leverage and conviction
    (+inf at confidence 1). No confidence threshold. With ``max_rules``, more rules
    than that are refused before they are made; the default is no limit."""
    itemsets = itemsets.persist(StorageLevel.MEMORY_AND_DISK)
    if max_rules is not None:
        n_rules = rule_count(itemsets)
        if n_rules > max_rules:
            raise ValueError(
                f"the frequent itemsets expand to {n_rules} rules, more than max_rules="
                f"{max_rules}; raise min_support or max_rules")
    numbered = numbered_itemsets(itemsets).persist(StorageLevel.MEMORY_AND_DISK)
    return with_items(rule_numbers(numbered), numbered)


def _tasks_for_rules(numbered: DataFrame) -> int:
    configured = int(numbered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, rule_count(numbered) // RULES_A_TASK)


def rule_splits(numbered: DataFrame, n_tasks: int) -> DataFrame:
    """Every split of every itemset of size >= 2 as five integers: the text ranks ``a`` and ``c`` of
    antecedents and consequents, and the baskets ``n_union``, ``n_a`` and ``n_c`` that hold the
    itemset and its halves.

    An itemset of k items gives 2^k - 2 rules, so a small table of itemsets is dealt over ``n_tasks``.
    """
    hashes = F.transform("itemset", lambda item: F.xxhash64(item))
    subsets = F.aggregate(hashes, F.array(F.lit(0).cast("bigint")), lambda keys, item: F.concat(
        keys, F.transform(keys, lambda key: key.bitwiseXOR(item))))
    # The first and the last subset are the empty set and the itemset itself.
    halves = F.slice(subsets, F.lit(2), F.size(subsets) - 2)
    split = (numbered.where("itemset_size > 1").repartition(n_tasks, "text_rank")
             .select("key", F.col("n_baskets").cast("int").alias("n_union"), F.explode(halves).alias("a_key"))
             .withColumn("c_key", F.col("key").bitwiseXOR(F.col("a_key"))))
    for half in "ac":
        split = split.join(numbered.select(F.col("key").alias(f"{half}_key"), F.col("text_rank").cast("int").alias(half),
                                           F.col("n_baskets").cast("int").alias(f"n_{half}")), f"{half}_key")
    return split.select("a", "c", "n_union", "n_a", "n_c")


def ranked_rules(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """All rules with ``rank`` 1.. by lift and support (descending), then by the antecedents' and the
    consequents' comma-joined text. ``n_baskets`` is the number of baskets the itemsets come from.

    Rules are never sorted as a whole. Those with the same antecedents, support and consequent count
    follow each other in the ranking; such groups are counted, the far smaller table of groups is
    put in order, and a rule's rank is its group's place plus its own within the group.
    """
    spark = itemsets.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = output_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    numbered = written(numbered_itemsets(itemsets.persist(StorageLevel.MEMORY_AND_DISK)), "itemsets")
    n_tasks = _tasks_for_rules(numbered)
    rules = written(rule_splits(numbered, n_tasks), "rules")
    group = ["a", "n_union", "n_c"]
    n = F.lit(float(n_baskets))
    groups = written(rules.groupBy(*group, "n_a").agg(F.count(F.lit(1)).alias("size")).withColumn(
        "lift", F.col("n_union") * n / (F.col("n_a").cast("double") * F.col("n_c"))), "rule_groups")
    placed = with_positions(groups, [("lift", False), ("n_union", False), "a"], weight="size", out="before")
    within = Window.partitionBy(*group).orderBy("c")
    ranked = rules.repartition(n_tasks, *group).withColumn("place", F.row_number().over(within)).join(placed.select(*group, "lift", "before"), group)
    for half, name in (("a", "antecedents"), ("c", "consequents")):
        ranked = ranked.join(numbered.select(F.col("text_rank").cast("int").alias(half), F.col("itemset").alias(name)), half)
    a_support, c_support, support = (F.col(c) / n for c in ("n_a", "n_c", "n_union"))
    confidence = support / a_support
    return ranked.select(
        "antecedents", "consequents", a_support.alias("antecedent_support"), c_support.alias("consequent_support"),
        support.alias("support"), confidence.alias("confidence"), "lift",
        (support - a_support * c_support).alias("leverage"),
        F.when(F.col("n_union") == F.col("n_a"), F.lit(float("inf")))
        .otherwise((F.lit(1.0) - c_support) / (F.lit(1.0) - confidence)).alias("conviction"),
        (F.col("before") + F.col("place")).cast("int").alias("rank"))


def with_rule_text(rules: DataFrame) -> DataFrame:
    return (rules.withColumn("_ante_text", F.array_join("antecedents", ","))
            .withColumn("_cons_text", F.array_join("consequents", ",")))


def mine_rules(b: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT,
               max_rules: int | None = None) -> DataFrame:
    """Frequent itemsets and every rule of the given baskets."""
    sets, _ = frequent_itemsets(b, min_support)
    return association_rules(sets, max_rules)


def top_rule_products(rules: DataFrame, by: str = "tier") -> DataFrame:
    """Per group, the smallest consequent code of the top rule (lift desc, support
    desc, antecedent text, consequent text). A plain grouped ``min`` over a struct of
    the sort keys: partial aggregation on every partition, no window, no sort."""
    keyed = with_rule_text(rules)
    best = keyed.groupBy(by).agg(F.min(F.struct(
        (-F.col("lift")).alias("k1"), (-F.col("support")).alias("k2"),
        F.col("_ante_text").alias("k3"), F.col("_cons_text").alias("k4"),
        F.array_min("consequents").alias("product"), F.col("lift").alias("lift"))).alias("_b"))
    return best.select(by, F.col("_b.product").alias("product"), F.col("_b.lift").alias("lift"))


# ---------------------------------------------------------------------------
# Jobs over a data folder.
# ---------------------------------------------------------------------------

def _prepared(spark, data_dir, sheet):
    from clientele.plans.lines import prepared_lines
    return prepared_lines(spark, data_dir, sheet)


def invoice_baskets_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """One basket of positive-quantity stock codes per invoice."""
    return baskets(_prepared(spark, data_dir, sheet))


def basket_sizes_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Distinct products per basket."""
    return basket_sizes(baskets(_prepared(spark, data_dir, sheet)))


def item_basket_counts_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Baskets per product."""
    return item_basket_counts(baskets(_prepared(spark, data_dir, sheet)))


def frequent_itemsets_job(spark, data_dir: str, sheet: str = "2010-2011",
                          min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Frequent itemsets over all invoices."""
    return frequent_itemsets(baskets(_prepared(spark, data_dir, sheet)), min_support)[0]


def association_rules_job(spark, data_dir: str, sheet: str = "2010-2011",
                          min_support: float = DEFAULT_MIN_SUPPORT,
                          max_rules: int | None = None) -> DataFrame:
    """Every rule of every frequent itemset over all invoices."""
    sets = frequent_itemsets(baskets(_prepared(spark, data_dir, sheet)), min_support)[0]
    return association_rules(sets, max_rules)


def country_basket_rules_job(spark, data_dir: str, country: str = "Germany",
                             sheet: str = "2010-2011",
                             min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Rules over one country's invoices, ranked by lift."""
    lines = _prepared(spark, data_dir, sheet).where(F.col("country") == F.lit(country))
    return ranked_rules(*frequent_itemsets(baskets(lines), min_support))


TIERS = ("A", "B", "C")


def tier_baskets(lines: DataFrame, members: DataFrame) -> DataFrame:
    """The :func:`baskets` of each tier's customers, with ``tier``. ``members`` holds ``customer_id`` and ``tier``.

    Each customer's baskets are made first, so that baskets meet the tiers and not the far more numerous
    lines. Only where customers of one tier share an invoice, its basket is made from their lines together.
    """
    # Grouping costs far more than the size of the lines tells, and a task too many would run on its own at the end.
    n_tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = stored(baskets(lines, by=["customer_id", "invoice"], n_tasks=n_tasks).join(members, "customer_id").select(
        "tier", "invoice", "items"), "customer_baskets")
    shared = stored(own.groupBy("tier", "invoice").count().where("count > 1").select(
        F.col("tier").alias("_tier"), F.col("invoice").alias("_invoice")), "shared_invoices")
    if shared.isEmpty():
        return own
    same_invoice = F.col("invoice").eqNullSafe(F.col("_invoice"))
    same = same_invoice & (F.col("tier") == F.col("_tier"))
    together = lines.join(shared, same_invoice, "left_semi").join(members, "customer_id").join(shared, same, "left_semi")
    return own.join(shared, same, "left_anti").unionByName(baskets(together, by=["tier", "invoice"]))


def tier_rules(lines: DataFrame, tiers: DataFrame, tier_col: str = "cltv_p_segment",
               min_support: float = DEFAULT_MIN_SUPPORT,
               max_rules: int | None = None) -> DataFrame:
    """Rules mined separately within each tier's baskets (supports relative to the
    tier's basket count), with a ``tier`` column."""
    members = tiers.select("customer_id", F.col(tier_col).alias("tier")).where(
        F.col("tier").isNotNull())
    held = tier_baskets(lines, members)
    out = None
    for t in TIERS:
        r = mine_rules(held.where(F.col("tier") == F.lit(t)), min_support, max_rules) \
            .select(F.lit(t).alias("tier"), "*")
        out = r if out is None else out.unionByName(r)
    return out


def tier_rules_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """Rules per predicted-value tier."""
    from clientele.plans.lifetime import fitted_tiers
    lines, tiers = fitted_tiers(spark, data_dir, sheet)
    return tier_rules(lines, tiers)


def tier_products_job(spark, data_dir: str, sheet: str = "2010-2011") -> DataFrame:
    """One recommended product per predicted-value tier."""
    return top_rule_products(tier_rules_job(spark, data_dir, sheet))


def recommend(lines: DataFrame, tiers: DataFrame, products: DataFrame, country: str,
              tier_col: str = "cltv_p_segment") -> DataFrame:
    """Customers with a line in ``country``, their tier and their tier's product.

    The product table has one row per tier, so it is broadcast.
    """
    buyers = (lines.where((F.col("country") == F.lit(country)) & F.col("customer_id").isNotNull())
              .select("customer_id").distinct())
    with_tier = buyers.join(tiers.select("customer_id", tier_col), "customer_id", "left")
    prod = products.select(F.col("tier").alias(tier_col), F.col("product").alias(
        "recommended_product"))
    return with_tier.join(F.broadcast(prod), tier_col, "left").select(
        "customer_id", tier_col, "recommended_product")


def segment_recommendations_job(spark, data_dir: str, country: str = "Germany",
                                sheet: str = "2010-2011") -> DataFrame:
    """Each customer buying in ``country`` gets their tier's top rule product."""
    from clientele.plans.lifetime import fitted_tiers
    lines, tiers = fitted_tiers(spark, data_dir, sheet)
    products = top_rule_products(tier_rules(lines, tiers)).persist(StorageLevel.MEMORY_AND_DISK)
    return recommend(lines, tiers, products, country)
