"""Judge web addresses: explicit rules first, then the path templates of each host.

Variable segments of a path become wildcards: numbers always, and names where a branch has many children and none of
them dominates. Branches whose labelled shares of blocked pages do not differ are merged. A template is rejected if its
share of blocked pages, smoothed towards the share of all labelled pages, is high enough. The pages that the rules
decide are the labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murai.llm.scratch import stored

#: Verdict by rule. A rule holds for its host, all subdomains, and paths that start with its own.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
DEPTH = 4
MANY_CHILDREN, DOMINANT = 20, 0.5
#: Labelled pages that a branch needs before it is compared, and the largest difference that counts as chance.
LEAST_LABELS, LIKE = 10, 2.0
#: Pages' worth of the overall share in every template's own, and the share from which a template is rejected.
SMOOTHING, REJECTED = 10, 0.8


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(
        rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null."""
    fits = [F.when((F.concat(F.lit("."), host).endswith("." + rule.split("/", 1)[0]))
                   & path.startswith("/" + rule.split("/", 1)[1]), F.lit(rule))
            for rule in sorted(rules, key=len, reverse=True)]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def segments(path: Column) -> Column:
    """The first ``DEPTH`` parts of a path, with every number replaced by ``{n}``; empty past its end."""
    parts = F.transform(F.filter(F.split(path, "/"), lambda s: s != ""), lambda s: F.regexp_replace(s, "[0-9]+", "{n}"))
    return F.transform(F.sequence(F.lit(0), F.lit(DEPTH - 1)), lambda i: F.coalesce(F.get(parts, i), F.lit("")))


def generalise(paths: DataFrame) -> DataFrame:
    """Add ``template`` to ``paths`` (host, parts, pages, labelled, blocked), one level of the tree after another."""
    tree = paths.withColumn("template", F.lit(""))
    for level in range(DEPTH):
        tree = tree.withColumn("part", F.get("parts", F.lit(level)))
        sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
        children = tree.groupBy("host", "template", "part").agg(*sums)
        parents = children.groupBy("host", "template").agg(
            F.count("*").alias("children"), F.max("pages").alias("largest"), *[F.sum(c).alias(f"all_{c}") for c in (
                "pages", "labelled", "blocked")])
        share = F.col("all_blocked") / F.greatest("all_labelled", F.lit(1))
        others = F.col("all_labelled") - F.col("labelled")
        error = F.sqrt(share * (1 - share) * (1 / F.greatest("labelled", F.lit(1)) + 1 / F.greatest(others, F.lit(1))))
        gap = F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1))
                    - (F.col("all_blocked") - F.col("blocked")) / F.greatest(others, F.lit(1)))
        variable = (F.col("children") >= MANY_CHILDREN) & (F.col("largest") < DOMINANT * F.col("all_pages"))
        alike = (F.least("labelled", others) >= LEAST_LABELS) & (gap <= LIKE * error)
        named = children.join(parents, ["host", "template"]).select(
            "host", "template", "part", F.when(F.col("part") == "", "").when(variable | alike, "/*")
            .otherwise(F.concat(F.lit("/"), "part")).alias("step"))
        tree = (tree.join(named, ["host", "template", "part"])
                .withColumn("template", F.concat("template", "step")).drop("part", "step"))
        tree = stored(tree, "templates")
    return tree


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Host, path, deciding rule, template and verdict (allow or block) for every row of ``pages`` (page_id, url).

    A null address, or one without ``://``, has an empty host and path and is judged with its like. Repeated rows are
    judged alike. A template without labelled pages has no purity and is allowed.
    """
    rules = RULES if rules is None else rules
    host, path = address(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    verdicts = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    judged = (split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("ruled", verdicts).withColumn("parts", segments(F.col("path"))))
    paths = stored(judged.groupBy("host", "parts").agg(
        F.count("*").alias("pages"), F.count("ruled").alias("labelled"),
        F.count_if(F.col("ruled") == "block").alias("blocked")), "paths")
    prior = paths.agg(F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).first()[0] or 0.0
    templates = generalise(paths)
    smoothed = (F.sum("blocked") + SMOOTHING * prior) / (F.sum("labelled") + SMOOTHING)
    purity = F.when(F.sum("labelled") > 0, smoothed)
    rejected = templates.groupBy("host", "template").agg(purity.alias("purity"))
    known = templates.join(rejected, ["host", "template"]).select("host", "parts", "template", "purity")
    by_template = F.when(F.col("purity") >= REJECTED, "block").otherwise("allow")
    return judged.join(known, ["host", "parts"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_template).alias("verdict"), "template", "purity")
