"""Allow or block web addresses by rules and by what addresses look like.

A rule names a host and the start of a path, fits the host and its subdomains,
and the longest fitting rule decides.  Addresses that no rule fits are judged by
gradient-boosted trees over lexical features: lengths, depths, share of digits,
entropy, parameters, and how often labelled addresses with the same host or file
suffix were allowed.  The rules' own verdicts are the labels.

Everything runs as DataFrame expressions and Spark's own tree learner.

Defined cases: an address that is NULL or has no ``://`` has an empty host and
path and fits no rule.  When the rules label nothing, every other address is
allowed; when they give one verdict only, that verdict holds for all.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fulfilment.llm.common import read_table, stored
from fulfilment.session import broadcast_if_small

ALLOW, BLOCK = "allow", "block"
#: Labelled addresses that the trees are fitted on.
TRAINING_URLS = 20_000
SUFFIXES_BROADCAST_MAX_ROWS = 500_000
TREES = 12
DEPTH = 4
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
COUNTED = LETTERS + "0123456789-._~/?#=&%+:@"


class Rule(NamedTuple):
    """``host`` and ``path`` as they follow each other in an address."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def with_address_parts(urls: DataFrame) -> DataFrame:
    """Add the lower-cased ``host`` and the ``path`` of each ``url``."""
    url = F.coalesce("url", F.lit(""))
    return urls.withColumns(
        {
            "host": F.translate(F.regexp_extract(url, ADDRESS, 1), LETTERS.upper(), LETTERS),
            "path": F.regexp_extract(url, ADDRESS, 2),
        }
    )


def rule_for(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The name and the verdict of the longest rule that fits, else NULL."""
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    fits = [
        ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        for r in ordered
    ]

    def first(values: list[str]) -> Column:
        pairs = reversed(list(zip(fits, values, strict=True)))
        return reduce(lambda rest, p: F.when(p[0], F.lit(p[1])).otherwise(rest), pairs, F.lit(None).cast("string"))

    return first([r.name for r in ordered]), first([r.verdict for r in ordered])


def entropy(text: Column) -> Column:
    """Bits per sign, over the signs that addresses are made of."""
    signs = F.array(*map(F.lit, COUNTED))
    size = F.length(text)
    counts = F.transform(signs, lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size)
    bits = F.aggregate(counts, F.lit(0.0), lambda sum_, p: sum_ - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return F.when(size > 0, bits).otherwise(0.0)


def with_features(urls: DataFrame) -> DataFrame:
    """Add lexical features and the two suffixes of each address."""
    url = F.lower(F.coalesce("url", F.lit("")))
    count = lambda pattern: F.regexp_count(url, F.lit(pattern)).cast("double")
    return urls.withColumns(
        {
            "f_length": F.length(url).cast("double"),
            "f_host_length": F.length("host").cast("double"),
            "f_host_depth": F.regexp_count("host", F.lit(r"\.")).cast("double"),
            "f_path_depth": F.regexp_count("path", F.lit("/")).cast("double"),
            "f_digits": count("[0-9]") / F.greatest(F.length(url), F.lit(1)),
            "f_entropy": entropy(url),
            "f_parameters": count("[?&][^?&#]+="),
            "f_signs": count("[-_%~]"),
            "f_secure": url.startswith("https").cast("double"),
            "host_suffix": F.regexp_extract("host", r"([^.]*)$", 1),
            "file_suffix": F.regexp_extract("path", r"\.([A-Za-z0-9]{1,8})$", 1),
        }
    )


def suffix_shares(labelled: DataFrame, suffix: str) -> DataFrame:
    """How many labelled addresses have a suffix and how often they're allowed.

    All labelled addresses count, so a rare suffix is known as soon as one has it.
    """
    n, allowed = F.count(F.lit(1)), F.sum("label")
    return stored(
        labelled.groupBy(suffix).agg(
            ((allowed + 1) / (n + 2)).alias(f"f_{suffix}_allowed"), F.log1p(n).alias(f"f_{suffix}_count")
        ),
        "suffix-shares",
    )


def judge(urls: DataFrame, rules: Sequence[Rule] = RULES, most: int = TRAINING_URLS) -> DataFrame:
    """Add ``host, path, rule, verdict`` to the ids and addresses in ``urls``.

    ``urls`` has ``page_id`` and ``url``; other columns are not looked at.
    """
    name, verdict = rule_for(rules)
    rows = with_address_parts(urls.select("page_id", "url")).withColumns({"rule": name, "ruled": verdict})
    featured = with_features(rows)
    marked = rows.where("ruled IS NOT NULL").withColumn("label", (F.col("ruled") == ALLOW).cast("double"))
    labelled = stored(with_features(marked.orderBy(F.xxhash64("url"), "page_id").limit(most)), "labelled-addresses")
    kinds = [r["label"] for r in labelled.select("label").distinct().collect()]
    if len(kinds) < 2:
        learned = F.lit(BLOCK if kinds == [0.0] else ALLOW)
        judged = featured
    else:
        shares = [broadcast_if_small(suffix_shares(with_features(marked), s), SUFFIXES_BROADCAST_MAX_ROWS) for s in ("host_suffix", "file_suffix")]
        filled = lambda df: df.join(shares[0], "host_suffix", "left").join(shares[1], "file_suffix", "left").na.fill(
            {f"f_{s}_{k}": v for s in ("host_suffix", "file_suffix") for k, v in (("allowed", 0.5), ("count", 0.0))}
        )
        columns = [c for c in filled(labelled).columns if c.startswith("f_")]
        assembler = VectorAssembler(inputCols=columns, outputCol="features")
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7)
        model = trees.fit(assembler.transform(filled(labelled)).select("label", "features"))
        judged = model.transform(assembler.transform(filled(featured)))
        learned = F.when(F.col("prediction") == 1.0, ALLOW).otherwise(BLOCK)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the address of every row of ``pages``."""
    return judge(read_table(spark, folder, "pages"))
