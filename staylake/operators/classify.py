"""Charge-name classification: canonical service names and revenue accounts.

The service dictionary is an ordered list of name patterns.  A charge name is
labelled with the last (highest-priority) pattern it contains, ignoring case;
``%`` in a pattern stands for any run of characters.  Matching runs once per
distinct name, not per charge line.

Comparing every name with every pattern would be a nested loop.  Instead a
pattern is looked up by the first two characters that must occur in a name, and
only names that hold them are compared with it.  Dictionaries of any size take
the same path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import outlet_account


def service_dictionary(service_names: DataFrame) -> DataFrame:
    """Clean rules: patterns trimmed of blanks, tabs and carriage returns; empty ones dropped."""
    trimmed = F.regexp_replace(F.col("pattern"), r"^\s+|\s+$", "")
    return (service_names.select("priority", trimmed.alias("pattern"), "account")
            .filter(F.length("pattern") > 0))


def canonical_names(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Label each distinct name with the last dictionary pattern it contains.

    ``names`` has a ``name`` column; the result has ``name, canonical, priority``
    with ``canonical = name`` and NULL priority where nothing matches.
    """
    distinct = names.select("name").filter(F.col("name").isNotNull()).distinct()
    text = F.lower("name")
    # Every character and every pair of neighbours, and the empty start that fits all names.
    starts = F.transform(F.sequence(F.lit(0), F.length(text)),
                         lambda i: F.array(F.substr(text, i, F.lit(1)), F.substr(text, i, F.lit(2))))
    keyed = distinct.select("name", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), F.flatten(starts))))
                            .alias("start"))
    pattern = F.lower("pattern")
    wanted = F.regexp_extract(pattern, "^%*([^%]{0,2})", 1)
    like = F.concat(F.lit("%"), F.regexp_replace(pattern, r"([_\\])", r"\\$1"), F.lit("%"))
    by_start = rules.select("priority", "pattern", wanted.alias("start"), like.alias("like"))
    best = (keyed.join(by_start, "start").filter(F.expr("lower(name) LIKE like"))
            .groupBy("name").agg(F.max(F.struct("priority", "pattern")).alias("rule")))
    return distinct.join(best, "name", "left").select(
        "name", F.coalesce("rule.pattern", "name").alias("canonical"), F.col("rule.priority").cast("int").alias("priority"))


def closest_patterns(names: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule with an account whose pattern needs the fewest one-letter edits to become each name.

    ``names`` has a ``name`` column; the result has ``name, suggestion, distance``.
    Case and outer blanks of names don't count; ``%`` is an ordinary character;
    equally close patterns go by priority.  Without any such rule there is no row.

    First the pattern that shares most pairs of letters with a name gives a distance
    that the closest one cannot exceed.  Since every edit changes the length by one at
    most, only patterns whose length is within that distance are then compared.
    """
    known = rules.filter(F.col("account").isNotNull()).select("priority", "pattern", F.lower("pattern").alias("wanted"))
    texts = names.select("name", F.lower(F.trim("name")).alias("text"))

    def pairs(text):
        return F.explode(F.array_distinct(F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1))), lambda i: F.substring(text, i, F.lit(2)))))

    distinct = texts.select("text").distinct()
    shared = (distinct.select("text", pairs("text").alias("pair"))
              .join(known.select("wanted", pairs("wanted").alias("pair")).distinct(), "pair")
              .groupBy("text", "wanted").agg(F.count("*").alias("pairs")))
    likely = shared.groupBy("text").agg(F.max(F.struct("pairs", "wanted")).alias("best"))
    # A name that shares nothing can still be rewritten into the shortest pattern.
    shortest = known.agg(F.min(F.length("wanted"))).first()[0] or 0
    bound = F.coalesce(F.levenshtein("text", "best.wanted"), F.greatest(F.length("text"), F.lit(shortest)))
    lengths = F.sequence(F.greatest(F.length("text") - F.col("bound"), F.lit(1)), F.length("text") + F.col("bound"))
    near = (distinct.join(likely, "text", "left").withColumn("bound", bound)
            .select("text", F.explode(lengths).alias("length"))
            .join(known.withColumn("length", F.length("wanted")), "length"))
    best = near.groupBy("text").agg(F.min(F.struct(
        F.levenshtein("text", "wanted").alias("distance"), "priority", "pattern")).alias("best"))
    return texts.join(best, "text").select("name", F.col("best.pattern").alias("suggestion"), "best.distance")


def accounts_by_pattern(rules: DataFrame) -> DataFrame:
    """Smallest non-NULL account per pattern, keyed by the lower-cased pattern."""
    return (rules.filter(F.col("account").isNotNull())
            .groupBy(F.lower("pattern").alias("pattern_key"))
            .agg(F.min("account").alias("rule_account")))


def classify_accounts(lines: DataFrame, rules: DataFrame, revenue_accounts: DataFrame,
                      canonical: DataFrame | None = None) -> DataFrame:
    """Add ``canonical`` and the final ``account`` to ledger lines.

    Lines with account '0' take the account of the rule whose pattern equals
    their canonical name (ignoring case); none leaves '0'.  Accounts marked
    ``short_form`` get a '1' prefix.  Outlet owners (-FB2, -SP2) override both.
    """
    if canonical is None:
        canonical = canonical_names(lines.select("name"), rules)
    labelled = (lines.join(canonical.select("name", "canonical"), "name", "left")
                .withColumn("canonical", F.coalesce(F.col("canonical"), F.col("name"))))
    by_pattern = accounts_by_pattern(rules)
    with_rule = labelled.join(by_pattern, F.lower(labelled.canonical) == by_pattern.pattern_key, "left")
    account = F.when(F.col("account") == "0", F.coalesce(F.col("rule_account"), F.lit("0"))) \
        .otherwise(F.col("account"))
    short = (revenue_accounts.filter(F.col("short_form"))
             .select(F.col("account").alias("short_account")).distinct())
    stepped = (with_rule.withColumn("account", account).drop("pattern_key", "rule_account")
               .join(short, F.col("account") == F.col("short_account"), "left"))
    prefixed = F.when(F.col("short_account").isNotNull(), F.concat(F.lit("1"), F.col("account"))) \
        .otherwise(F.col("account"))
    return (stepped.withColumn("account", outlet_account(F.col("owner_id"), prefixed))
            .drop("short_account"))


def accounts_with_fallback(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Account by exact service name, retrying with ``property-name``.

    The first lookup takes the smallest account among rules whose pattern
    equals the name.  Where such a rule exists but gives NULL or '0', the
    lookup is repeated with the property-qualified name; a name with no rule
    is not retried.  A final NULL becomes '0'.
    """
    exact = (rules.groupBy(F.col("pattern").alias("rule_name"))
             .agg(F.min("account").alias("rule_account")))
    first = lines.join(exact, lines.name == exact.rule_name, "left")
    retry_key = F.concat(F.col("property_id"), F.lit("-"), F.col("name"))
    retry = exact.select(F.col("rule_name").alias("retry_name"),
                         F.col("rule_account").alias("retry_account"))
    needs_retry = F.col("rule_name").isNotNull() & (F.col("rule_account").isNull()
                                                    | (F.col("rule_account") == "0"))
    second = first.join(retry, needs_retry & (retry_key == F.col("retry_name")), "left")
    account = F.when(needs_retry, F.col("retry_account")).otherwise(F.col("rule_account"))
    return second.withColumn("account", F.coalesce(account, F.lit("0"))) \
        .drop("rule_name", "rule_account", "retry_name", "retry_account")
