"""Judge urls by rules and, where none fits, by the reputation of their host.

A host's reputation is the share of bad pages among its labelled ones.  Few labels say little, so each share
is shrunk: a host towards its registered domain, a domain towards its suffix, a suffix towards all pages.  How
strongly follows from the data, once per level: the more its members differ beyond chance, the less they lean on
what is above them (a beta-binomial model fitted by moments).  A host is blocked when even the lower bound of
its share is too high.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.hosts import domain_of, host_of, path_of, suffix_of
from gradeflow.llm.stored import stored

#: Host and path, longest first wins; a rule holds for its host and all subdomains.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: A host is blocked when its share of bad pages is above this with a probability of about 95 %.
MAX_BAD = 0.5
_Z = 1.645
#: Bounds of what a level's mean is worth to its members, in labels.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1000.0


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fitting.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _grouped(members: DataFrame, *by: str) -> DataFrame:
    """Labels (n) and bad ones (k) per group, with what :func:`_strength` needs of its members that have labels."""
    return members.groupBy(*by).agg(
        F.sum("n").alias("n"),
        F.sum("k").alias("k"),
        F.sum(F.when(F.col("n") > 0, F.col("k") * F.col("k") / F.col("n"))).alias("squares"),
        F.sum(F.col("n") * F.col("n")).alias("sizes"),
        F.count(F.when(F.col("n") > 0, 1)).alias("members"),
    )


def _strength(groups: DataFrame) -> float:
    """How many labels a group's mean is worth to its members, one figure for all groups of a level.

    The members' shares spread more than chance alone explains; the more they do, the less they have in common.
    Groups with one labelled member, or with equal outcomes only, say nothing about that.
    """
    n, k = F.col("n"), F.col("k")
    chance = (k / n) * (1 - k / n)
    sums = groups.where("n > 0").agg(
        F.sum(F.col("squares") - k * k / n).alias("spread"),
        F.sum(chance * (F.col("members") - 1)).alias("least"),
        F.sum(chance * (n - F.col("sizes") / n)).alias("most"),
    ).first()
    if not sums.most:
        return LEAST_STRENGTH
    beyond_chance = max(sums.spread - sums.least, 1e-9)
    return min(MOST_STRENGTH, max(LEAST_STRENGTH, (sums.most - sums.spread) / beyond_chance))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Return (host, bad_share, bad_share_low) for every host in ``outcomes`` (host, bad: 1, 0 or null for no label)."""
    hosts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("k"))
    hosts = stored(hosts.select("host", domain_of(F.col("host")).alias("domain"), suffix_of(F.col("host")).alias("suffix"), "n", "k"), "hosts")
    domain_groups = stored(_grouped(hosts, "suffix", "domain"), "domains")
    suffix_groups = stored(_grouped(domain_groups, "suffix"), "suffixes")
    every = _grouped(suffix_groups)
    total = every.select(F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("k", F.lit(0)).alias("k")).first()

    def shrunk(mean: Column | float, strength: float) -> Column:
        return (F.col("k") + strength * mean) / (F.col("n") + strength)

    suffixes = suffix_groups.select("suffix", shrunk((total.k + 1) / (total.n + 2), _strength(every)).alias("suffix_mean"))
    domains = domain_groups.join(suffixes, "suffix").select("suffix", "domain", shrunk(F.col("suffix_mean"), _strength(suffix_groups)).alias("mean"))
    strength = _strength(domain_groups)
    share, worth = shrunk(F.col("mean"), strength), F.col("n") + strength
    low = share - _Z * F.sqrt(share * (1 - share) / (worth + 1))
    return hosts.join(domains, ["suffix", "domain"]).select("host", share.alias("bad_share"), F.greatest(low, F.lit(0.0)).alias("bad_share_low"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, max_bad: float = MAX_BAD) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, bad_share, bad_share_low) for every row of ``pages``.

    ``pages`` has page_id, url and bad, the labelled outcome of the page (1 bad, 0 good, null unknown).  A null
    url or one without ``://`` has an empty host and path and is judged with all others like it.
    """
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "bad")
    judged = pages.drop("bad").join(stored(host_reputation(pages), "reputation"), "host")
    rule = rule_of(F.col("host"), F.col("path"), rules)
    judged = judged.select("page_id", "host", "path", rule.alias("rule"), "bad_share", "bad_share_low")
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()]) if rules else F.lit(None)
    verdict = F.coalesce(by_rule, F.when(F.col("bad_share_low") > max_bad, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "bad_share", "bad_share_low")
