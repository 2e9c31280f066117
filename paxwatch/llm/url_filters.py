"""Match URLs against large sets of filter rules using only built-in Spark functions.

Each rule is indexed by the literal token of its pattern that appears in the fewest URLs. Joining a URL's tokens to
this index yields a small set of candidate rules, and only their regular expressions are evaluated.

Patterns use ad-block filter syntax and are matched against the URL without its scheme: ``*`` matches any text and
``^`` matches a separator or the end of the URL. A leading ``||`` anchors the pattern to the start of the host or of
a parent domain, and a trailing ``|`` anchors it to the end of the URL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxwatch.llm.expressions import literal_table, lower_ascii
from paxwatch.llm.rows import unique_column_name, with_lookup
from paxwatch.storage.scratch import broadcast_if_small

RULE_SCHEMA = (
    "rule string, pattern string, action string, priority int, match_case boolean"
)

# Hostname keywords that indicate gambling, adult, drug-selling, advertising and spam sites.
UNWANTED_HOST_WORDS = "ads adserver adult bets betting casino escort pills poker porn spam viagra xxx".split()

# Pages with no lasting content: admin pages, logins, shopping carts, sessions and executable downloads.
UNWANTED_PAGES = (
    "/wp-admin/",
    "/login^",
    "/logout^",
    "/cart^",
    "/checkout^",
    "^sessionid=",
    ".exe|",
    ".apk|",
)

_CATCH_ALL_TOKEN = ""


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def build_site_rules(sites: DataFrame, priority: int = 1) -> DataFrame:
    """Build a rule per (``action``, ``host``, ``path``) row, matching that path prefix on the host and subdomains."""
    rule_name = F.concat(
        lower_ascii(F.col("host")), F.coalesce(F.nullif("path", F.lit("")), F.lit("/"))
    )
    return sites.select(
        rule_name.alias("rule"),
        F.concat(F.lit("||"), rule_name).alias("pattern"),
        "action",
        F.lit(priority).alias("priority"),
        F.lit(True).alias("match_case"),
    )


def build_default_blocklist(spark: SparkSession, priority: int = 0) -> DataFrame:
    """Build rules that block ``UNWANTED_HOST_WORDS`` and ``UNWANTED_PAGES``."""
    host_patterns = [
        template.format(word)
        for word in UNWANTED_HOST_WORDS
        for template in ("||{}.", "||{}-", "-{}.*/")
    ]
    rows = [
        (pattern, pattern, "block", priority, False)
        for pattern in (*host_patterns, *UNWANTED_PAGES)
    ]
    return literal_table(spark, rows, RULE_SCHEMA)


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each valid rule into its rank, its regex and the whole tokens that any matching URL must contain."""
    pattern = F.col("pattern")
    host_anchor = pattern.startswith("||")
    end_anchor = pattern.rlike(r"(?<!\A\|)\|\z")
    body = F.regexp_replace(pattern, r"\A\|\||\|\z", "")
    escaped = F.regexp_replace(body, r"([\p{Punct}&&[^*^]])", r"\\$1")
    regex = F.concat(
        F.when(F.col("match_case"), "(?s)").otherwise("(?si)"),
        F.when(host_anchor, r"\A(?:[^/?#]*\.)?").otherwise(""),
        F.replace(
            F.replace(escaped, F.lit("*"), F.lit(".*")),
            F.lit("^"),
            F.lit(r"(?:[^\w.%-]|\z)"),
        ),
        F.when(end_anchor, r"\z").otherwise(""),
    )
    # Treat unanchored ends as wildcards: an alphanumeric run next to either may be only part of a URL token.
    padded = F.concat(
        F.when(host_anchor, "").otherwise("*"),
        lower_ascii(body),
        F.when(end_anchor, "").otherwise("*"),
    )
    tokens = F.regexp_extract_all(padded, F.lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"), 0)
    rank = F.struct(
        F.coalesce("priority", F.lit(0)), F.length(body), "action", "rule", "pattern"
    )
    valid_rules = rules.filter(
        (F.length(body) > 0) & F.col("action").isin("allow", "block")
    )
    return valid_rules.select(
        rank.alias("rank"), regex.alias("regex"), tokens.alias("tokens")
    )


def _url_tokens(pages: DataFrame) -> DataFrame:
    url = F.col("url")
    after_host = F.regexp_extract(url, r"(?s)://[^/?#]*(.*)", 1)
    targets = pages.filter(url.contains("://")).select(
        url, F.concat(url_host(url), after_host).alias("target")
    )
    tokens = F.regexp_extract_all(lower_ascii(F.col("target")), F.lit("[a-z0-9]+"), 0)
    return targets.withColumn(
        "token", F.explode(F.array_distinct(F.array_append(tokens, _CATCH_ALL_TOKEN)))
    )


def index_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Index each rule by its least frequent ``token`` across all URLs. Rules with none use the catch-all token."""
    rule_tokens = _compile_rules(rules).withColumn(
        "token", F.explode(F.array_append("tokens", _CATCH_ALL_TOKEN))
    )
    matches = _url_tokens(pages).join(
        broadcast_if_small(rule_tokens.select("token").distinct()), "token", "left_semi"
    )
    rule_token_counts = rule_tokens.join(
        matches.groupBy("token").count(), "token", "left"
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return rule_token_counts.groupBy("rank", "regex").agg(
        F.min_by("token", sort_key).alias("token")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the winning ``rule`` and ``pattern`` (null if none matches), and the ``verdict``.

    ``rules`` must follow ``RULE_SCHEMA``. When several rules match a ``url``, the highest priority wins, then the
    longest pattern, then ``block`` over ``allow``, then the rule name that sorts last. Rules with an empty pattern
    or any other action are ignored. Unmatched URLs get the ``default`` verdict. Null URLs and URLs without ``://``
    never match.
    """
    candidates = _url_tokens(pages).join(
        broadcast_if_small(index_rules(pages, rules)), "token"
    )
    best_matches = (
        candidates.filter(F.regexp_like("target", "regex"))
        .groupBy("url")
        .agg(F.max("rank"))
    )
    match_col = unique_column_name(pages, "winner")
    url = F.col("url")
    output_cols = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": F.col(match_col)["rule"],
        "pattern": F.col(match_col)["pattern"],
        "verdict": F.coalesce(F.col(match_col)["action"], F.lit(default)),
    }
    return (
        with_lookup(pages, url, best_matches, match_col)
        .withColumns(output_cols)
        .drop(match_col)
    )
