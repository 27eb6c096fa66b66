"""URL filter: rules first, then a character language-model ratio.

URLs that a rule accepts or rejects train two character models. A model predicts
a character from the ones before it, with contexts of up to ``order`` characters:
the estimate of each context length leans on that of the next shorter one, so
rare contexts fall back smoothly. A URL without a rule gets the mean
log-likelihood difference of its characters under both models, and is accepted
if that lies above the threshold that best separates ruled URLs which the models
did not see. Everything is DataFrame expressions, joins and aggregations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.graph import stored

#: Fills the context before the first character.
_PAD = "\u0002"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule, written ``host/path``, that fits a host or a parent of it and the start of the path; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        on_host = (host == domain) | host.endswith("." + domain)
        fits.append(F.when(on_host & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _models(grams: DataFrame, order: int, strength: float) -> DataFrame:
    """``(gram, ratio)``: log-likelihood difference of a gram's last character, accepted over rejected.

    ``grams`` has distinct ``gram`` of ``order + 1`` characters with how often
    accepted (``yes``) and rejected (``no``) URLs have it; unseen ones included.
    """
    table = grams.withColumns({"p_yes": F.lit(1 / 256), "p_no": F.lit(1 / 256)})
    for n in range(1, order + 2):
        last = F.col("gram").substr(F.lit(order + 2 - n), F.lit(n))
        context = F.col("gram").substr(F.lit(order + 2 - n), F.lit(n - 1))
        ends = grams.groupBy(last.alias("end")).agg(F.sum("yes").alias("end_yes"), F.sum("no").alias("end_no"))
        starts = ends.groupBy(F.col("end").substr(F.lit(1), F.lit(n - 1)).alias("context")).agg(F.sum("end_yes").alias("all_yes"), F.sum("end_no").alias("all_no"))
        table = table.withColumns({"end": last, "context": context}).join(ends, "end").join(starts, "context")
        better = {f"p_{c}": (F.col(f"end_{c}") + strength * F.col(f"p_{c}")) / (F.col(f"all_{c}") + strength) for c in ("yes", "no")}
        table = table.withColumns(better).select("gram", "p_yes", "p_no")
    return table.select("gram", F.log(F.col("p_yes") / F.col("p_no")).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """The score between ruled URLs that gives the best mean of both hit rates, from a histogram of 1/100 steps."""
    cells = scored.groupBy(F.least(F.greatest(F.floor(F.col("score") * 100), F.lit(-2000)), F.lit(2000)).alias("cell"), "accepted").count().collect()
    total = {a: sum(r["count"] for r in cells if r.accepted == a) for a in (True, False)}
    if not all(total.values()):
        return 0.0
    rate = lambda cut: sum(r["count"] / total[r.accepted] for r in cells if (r.cell >= cut) == r.accepted)
    cuts = sorted({r.cell for r in cells} | {0})
    best = max(map(rate, cuts))
    good = [c for c in cuts if rate(c) >= best - 1e-12]
    return min(good, key=abs) / 100


def judge_urls(pages: DataFrame, rules: dict[str, str], order: int = 4, strength: float = 2.0) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` of every row of ``pages`` (``page_id``, ``url``).

    ``rule`` is the longest fitting key of ``rules`` (``host/path`` to ``allow``
    or ``block``), else null; then ``score``, the models' mean log-likelihood
    difference over all that follows ``://``, decides. URLs without ``://`` have
    an empty host and path and are read whole; null and empty ones score 0. Equal
    URLs train the models once. With ruled URLs of one kind only, or none, URLs
    that score 0 and above are allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    after = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*(.*)\z", 1)
    read = F.when(F.contains("url", F.lit("://")), F.concat(host, after)).otherwise(F.coalesce("url", F.lit("")))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), read.alias("text"))
    pages = pages.withColumns({"rule": matching_rule(rules, F.col("host"), F.col("path")), "key": F.xxhash64("text")})
    given = F.create_map(*(F.lit(x) for r in rules.items() for x in r)) if rules else None
    pages = pages.withColumn("given", given[F.col("rule")] if rules else F.lit(None).cast("string"))
    texts = pages.where("text != ''").groupBy("key").agg(F.first("text").alias("text"), F.first("given").alias("given"))
    texts = stored(texts.withColumn("unseen", F.pmod("key", F.lit(4)) == 0), "urls")

    # Every character with those before it; from here on a URL is known by its key alone.
    every = F.regexp_extract_all(F.concat(F.lit(_PAD * order), "text"), F.lit(f"(?s)(?=(.{{{order + 1}}}))."), F.lit(1))
    spelled = texts.select("key", "given", "unseen", F.explode(every).alias("gram"))
    learnt = lambda verdict: F.sum(F.when((F.col("given") == verdict) & ~F.col("unseen"), 1).otherwise(0)).cast("double")
    grams = stored(spelled.groupBy("gram").agg(learnt("allow").alias("yes"), learnt("block").alias("no")), "urls")
    ratios = stored(_models(grams, order, strength), "urls")
    scores = stored(spelled.join(ratios, "gram").groupBy("key", "given", "unseen").agg(F.avg("ratio").alias("score")), "urls")

    cut = _threshold(scores.where("given is not null and unseen").select("score", (F.col("given") == "allow").alias("accepted")))
    judged = pages.join(scores.select("key", "score"), "key", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    verdict = F.coalesce("given", F.when(F.col("score") >= cut, "allow").otherwise("block"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
