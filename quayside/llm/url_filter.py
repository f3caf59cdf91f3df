"""Allow or block web addresses: listed hosts and paths first, boosted trees on the spelling of the rest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.boosting import Trees, fit
from quayside.llm.texts import hash_sample, prepare

# (host, path, verdict); a rule holds for its host, all subdomains, and paths that start with its own.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
LABELLED_ROWS = 50_000
FOLDS = 5
FEATURES = ("length", "depth", "digits", "entropy", "parameters", "labels", "hyphens", "suffix_blocked", "suffix_rows")


def with_rules(pages: DataFrame, rules=RULES) -> DataFrame:
    """(page_id, url, host, path, rule, rule_verdict, spared); the longest rule that fits wins, null if none does.

    ``spared``: no rule fits, but one blocks another part of this site.
    """
    address = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    lower = F.translate(F.regexp_extract("address", r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parts = pages.select("page_id", "url", address.alias("address")).select(
        "page_id", "url", lower.alias("host"), F.regexp_extract("address", r"^[^/?#]*([^?#]*)", 1).alias("path")
    )
    rule, verdict, spared = F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(False)
    for host, path, what in sorted(rules, key=lambda r: len(r[0] + r[1])):
        on_host = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits = on_host & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, what).otherwise(verdict)
        spared = spared | on_host if what == "block" and path != "/" else spared
    return parts.withColumns({"rule": rule, "rule_verdict": verdict, "spared": spared & rule.isNull()})


def suffix(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def lexical_features(urls: pd.Series, hosts: pd.Series, paths: pd.Series, suffixes: dict[str, tuple[float, float]]) -> np.ndarray:
    """The columns of ``FEATURES``; ``suffixes`` has the share of blocked rows and the logarithm of all rows."""
    out = np.zeros((len(urls), len(FEATURES)))
    for row, (url, host, path) in enumerate(zip(urls.fillna(""), hosts, paths)):
        codes = np.unique(np.frombuffer(url.encode("utf-32-le"), np.uint32), return_counts=True)[1] / max(1, len(url))
        query = url.partition("?")[2].partition("#")[0]
        out[row] = (
            len(url), path.count("/"), sum(map(url.count, "0123456789")) / max(1, len(url)), -(codes * np.log2(codes)).sum(),
            query.count("=") + query.count("&"), host.count(".") + 1, host.count("-"), *suffixes.get(".".join(host.split(".")[-2:]), (0.5, 0.0)),
        )
    return out


def suffix_statistics(blocked, rows) -> tuple:
    """Share of blocked rows, held towards one half, and the logarithm of all rows."""
    return (blocked + 1) / (rows + 2), np.log1p(rows)


def fit_urls(labelled: DataFrame, limit: int = LABELLED_ROWS) -> tuple[Trees, dict]:
    """Trees for the chance that an address is blocked, and the suffix statistics they use.

    ``labelled`` has url, host, path and verdict; about ``limit`` of its rows are used.
    """
    table = hash_sample(labelled.select("url", "host", "path", "verdict"), limit, "url").toArrow().to_pandas().sort_values("url", kind="stable")
    blocked = (table["verdict"] == "block").to_numpy(float)
    ends = table["host"].map(lambda host: ".".join(host.split(".")[-2:]))
    stats = pd.DataFrame({"end": ends, "blocked": blocked}).groupby("end")["blocked"].agg(["sum", "count"])
    suffixes = {end: suffix_statistics(r["sum"], r["count"]) for end, r in stats.iterrows()}
    features = lexical_features(table["url"], table["host"], table["path"], suffixes)
    # Statistics of a row to learn from come from the other folds, or they would give its own label away.
    fold = np.arange(len(table)) % FOLDS
    own = pd.DataFrame({"end": ends, "fold": fold, "blocked": blocked}).groupby(["end", "fold"])["blocked"].transform
    every = pd.DataFrame({"end": ends, "blocked": blocked}).groupby("end")["blocked"].transform
    features[:, -2:] = np.stack(suffix_statistics(every("sum") - own("sum"), every("count") - own("count")), 1)
    # A third of the rows see no statistics, so the trees also learn to judge unknown suffixes by spelling.
    features = lexical_features(table["url"], table["host"], table["path"], suffixes)
    features[::3, -2:] = (0.5, 0.0)
    return fit(features, blocked), suffixes


def judge_urls(pages: DataFrame, rules=RULES, limit: int = LABELLED_ROWS) -> DataFrame:
    """(page_id, host, path, rule, blocked_chance, verdict), one row per input row.

    Addresses that a rule fits are labelled examples; so are, as allowed, those of sites that a rule blocks only in part: it was not
    meant for the rest.  The trees judge all addresses without a rule.
    A null url, or one without ``://``, has an empty host and path and is judged by the trees too.
    """
    prepare(pages.sparkSession)
    parts = with_rules(pages.select("page_id", "url"), rules)
    trees, suffixes = fit_urls(parts.where("rule is not null or spared").withColumn("verdict", F.coalesce("rule_verdict", F.lit("allow"))), limit)

    @F.pandas_udf("double")
    def chance(urls: pd.Series, hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series(trees.probability(lexical_features(urls, hosts, paths, suffixes)))

    judged = parts.withColumn("blocked_chance", chance("url", "host", "path"))
    verdict = F.coalesce("rule_verdict", F.when(F.col("blocked_chance") >= 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", "blocked_chance", verdict.alias("verdict"))
