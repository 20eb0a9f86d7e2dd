"""Validation of user-import templates against study, site and user snapshots.

Each template row gets one verdict. The checks run in a fixed order (study,
then sites, then user) and the first failure wins; the precedence lives in one
``CASE WHEN`` so the joins feeding it can run in any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialbridge import rules
from trialbridge.functions.text import clean, nonblank_tokens, quoted_list, split_tokens, strip_ws
from trialbridge.operators.directory import directory_flags

VERDICT_COLUMNS = ["source_file", "row_idx", "row_number", "user_name", "study", "error_code",
                   "missing_sites", "message"]


def _empty() -> Column:
    return F.array().cast("array<string>")


def _cell(template: DataFrame, name: str) -> Column:
    """A template column by name; an absent column reads as ''."""
    return F.col(name) if name in template.columns else F.lit("")


def template_keys(template: DataFrame, user_col: str = "user_name", keep: tuple[str, ...] = ()) -> DataFrame:
    """Row identity plus the cleaned user and study, the raw site tokens and the columns in ``keep``."""
    return template.select(
        "source_file", "row_idx",
        clean(_cell(template, user_col)).alias("user"),
        clean(_cell(template, "study")).alias("study"),
        split_tokens(_cell(template, "site_access")).alias("tokens"), *keep)


def _with_study_sites(keys: DataFrame, site_sets: DataFrame) -> DataFrame:
    sets = site_sets.select("study", F.lit(True).alias("_known"), F.col("sites").alias("_sites"))
    return (keys.join(sets, "study", "left")
            .withColumn("study_exists", (F.col("study") != "") & F.coalesce("_known", F.lit(False))))


def _missing_sites(tokens: Column, sites: Column) -> Column:
    """Tokens (raw, in order, repeats kept) whose stripped value is not a site."""
    return F.filter(nonblank_tokens(tokens), lambda t: ~F.coalesce(F.array_contains(sites, strip_ws(t)), F.lit(False)))


def check_study_exists(template: DataFrame, site_sets: DataFrame) -> DataFrame:
    """For each template row, whether its stripped study is a known target study."""
    return _with_study_sites(template_keys(template), site_sets).select(
        "source_file", "row_idx", "study", "study_exists")


def check_sites_in_study(template: DataFrame, site_sets: DataFrame) -> DataFrame:
    """For rows of a known study: the requested sites that study lacks."""
    checked = _with_study_sites(template_keys(template), site_sets).where("study_exists")
    return checked.select("source_file", "row_idx", "study",
                          _missing_sites(F.col("tokens"), F.col("_sites")).alias("missing_sites"))


def _with_user_flags(keys: DataFrame, user_keys: DataFrame) -> DataFrame:
    flags = directory_flags(user_keys).withColumnRenamed("user_key", "user")
    return (keys.join(flags, "user", "left")
            .withColumn("in_cdms", F.coalesce("in_cdms", F.lit(False)))
            .withColumn("in_ctms", F.coalesce("in_ctms", F.lit(False))))


def user_status(in_cdms: Column, in_ctms: Column) -> Column:
    """'BOTH', 'CDMS', 'CTMS' or 'NONE' from the two membership flags."""
    return (F.when(in_cdms & in_ctms, F.lit("BOTH")).when(in_cdms, F.lit("CDMS"))
            .when(in_ctms, F.lit("CTMS")).otherwise(F.lit("NONE")))


def check_user_exists(template: DataFrame, user_keys: DataFrame) -> DataFrame:
    """For each template row, which directories already hold its user key."""
    return (_with_user_flags(template_keys(template), user_keys)
            .select("source_file", "row_idx", F.col("user").alias("user_key"), "in_cdms", "in_ctms",
                    user_status(F.col("in_cdms"), F.col("in_ctms")).alias("status")))


def _user_code(in_cdms: Column, in_ctms: Column) -> Column:
    return (F.when(in_cdms & in_ctms, F.lit(rules.EXISTS_BOTH)).when(in_cdms, F.lit(rules.EXISTS_CDMS))
            .when(in_ctms, F.lit(rules.EXISTS_CTMS)))


def _message(code: Column, n: Column, study: Column, user: Column, missing: Column,
             site_template: str = rules.MESSAGES[rules.UNKNOWN_SITE]) -> Column:
    """The message text of a verdict; null for an accepted row."""
    def fill(template: str) -> Column:
        parts: list[Column] = []
        rest = template
        values = {"{n}": n.cast("string"), "{study}": study, "{user}": user, "{list}": quoted_list(missing)}
        while rest:
            hits = [(rest.find(k), k) for k in values if rest.find(k) >= 0]
            if not hits:
                parts.append(F.lit(rest))
                break
            pos, key = min(hits)
            if pos:
                parts.append(F.lit(rest[:pos]))
            parts.append(values[key])
            rest = rest[pos + len(key):]
        return F.concat(*parts)

    out = F.when(code.isNull(), F.lit(None).cast("string"))
    for c, template in rules.MESSAGES.items():
        out = out.when(code == c, fill(site_template if c == rules.UNKNOWN_SITE else template))
    return out


def validate_first_error(template: DataFrame, site_sets: DataFrame, user_keys: DataFrame,
                         user_col: str = "user_name", keep: tuple[str, ...] = ()) -> DataFrame:
    """One verdict per template row: accepted (null error_code) or the first failed check.

    ``user_col`` picks the template column used as the user key (the user name
    by default; the last-name variant compares last names with user names).
    ``keep`` names input columns to carry along behind the verdict.
    """
    rows = _with_user_flags(_with_study_sites(template_keys(template, user_col, keep), site_sets), user_keys)
    missing = F.when(F.col("study_exists"), _missing_sites(F.col("tokens"), F.col("_sites"))).otherwise(_empty())
    rows = rows.withColumn("_missing", missing)
    code = (F.when(~F.col("study_exists"), F.lit(rules.UNKNOWN_STUDY))
            .when(F.size("_missing") > 0, F.lit(rules.UNKNOWN_SITE))
            .otherwise(_user_code(F.col("in_cdms"), F.col("in_ctms"))))
    rows = rows.withColumn("error_code", code).withColumn("row_number", F.col("row_idx") + 2)
    missing_out = F.when(F.col("error_code") == rules.UNKNOWN_SITE, F.col("_missing")).otherwise(_empty())
    return rows.select(
        "source_file", "row_idx", "row_number", F.col("user").alias("user_name"), "study", "error_code",
        missing_out.alias("missing_sites"),
        _message(F.col("error_code"), F.col("row_number"), F.col("study"), F.col("user"), missing_out)
        .alias("message"), *keep)


def rejected_rows(verdicts: DataFrame) -> DataFrame:
    """The error report: rejected rows and their messages."""
    return verdicts.where(F.col("error_code").isNotNull()).select(
        "source_file", "row_idx", "row_number", "user_name", "study", "error_code", "message")


def rejection_summary(verdicts: DataFrame) -> DataFrame:
    """Per file and verdict, the row count, and whether the whole file can be released."""
    counts = (verdicts.groupBy("source_file", F.coalesce("error_code", F.lit("VALID")).alias("verdict"))
              .agg(F.count("*").alias("rows")))
    files = (counts.groupBy("source_file")
             .agg(F.bool_and(F.col("verdict") == "VALID").alias("releasable")))
    return counts.join(files, "source_file")


def _flat_lists(cdms_study: DataFrame, site_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    studies = (cdms_study.where(F.col("status__v") == rules.ACTIVE_STATUS)
               .select(clean("name__v").alias("study")).distinct())
    sites = site_sets.select(F.explode("sites").alias("site")).distinct()
    return studies, sites


def _flat_checks(template: DataFrame, cdms_study: DataFrame, site_sets: DataFrame,
                 user_keys: DataFrame) -> DataFrame:
    """Rule outcomes of the older flat-list validators, one row per template row.

    Tokens are exploded and anti-joined against the flat site list, so no list is
    ever held in one row or broadcast without a size check.
    """
    studies, sites = _flat_lists(cdms_study, site_sets)
    keys = template_keys(template)
    tokens = (keys.select("source_file", "row_idx", F.posexplode("tokens").alias("pos", "tok"))
              .withColumn("site", strip_ws("tok")).where(F.col("site") != ""))
    missing = (tokens.join(sites, "site", "left_anti")
               .groupBy("source_file", "row_idx")
               .agg(F.sort_array(F.collect_list(F.struct("pos", "tok"))).alias("_m"))
               .select("source_file", "row_idx", F.transform("_m", lambda x: x["tok"]).alias("_missing")))
    rows = (keys.join(studies.withColumn("_listed", F.lit(True)), "study", "left")
            .join(missing, ["source_file", "row_idx"], "left"))
    rows = _with_user_flags(rows, user_keys)
    return rows.select(
        "source_file", "row_idx", "user", "study", "in_cdms", "in_ctms",
        ((F.col("study") != "") & F.col("_listed").isNull()).alias("bad_study"),
        F.coalesce("_missing", _empty()).alias("_missing"))


def validate_flat_lookups(template: DataFrame, cdms_study: DataFrame, site_sets: DataFrame,
                          user_keys: DataFrame) -> DataFrame:
    """Older variant: studies and sites checked against independent flat lists,
    so a blank study passes and a site of another study passes."""
    rows = _flat_checks(template, cdms_study, site_sets, user_keys).withColumn("row_number", F.col("row_idx") + 2)
    code = (F.when(F.col("bad_study"), F.lit(rules.UNKNOWN_STUDY))
            .when(F.size("_missing") > 0, F.lit(rules.UNKNOWN_SITE))
            .otherwise(_user_code(F.col("in_cdms"), F.col("in_ctms"))))
    rows = rows.withColumn("error_code", code)
    missing_out = F.when(F.col("error_code") == rules.UNKNOWN_SITE, F.col("_missing")).otherwise(_empty())
    return rows.select(
        "source_file", "row_idx", "row_number", F.col("user").alias("user_name"), "study", "error_code",
        missing_out.alias("missing_sites"),
        _message(F.col("error_code"), F.col("row_number"), F.col("study"), F.col("user"), missing_out,
                 rules.FLAT_SITE_MESSAGE).alias("message"))


def validate_all_errors(template: DataFrame, cdms_study: DataFrame, site_sets: DataFrame,
                        user_keys: DataFrame) -> DataFrame:
    """Older variant reporting every failed rule of a row (flat lists)."""
    rows = _flat_checks(template, cdms_study, site_sets, user_keys).withColumn("row_number", F.col("row_idx") + 2)
    user_code = _user_code(F.col("in_cdms"), F.col("in_ctms"))
    failures = F.filter(F.array(
        F.when(F.col("bad_study"), F.struct(F.lit(1).alias("rule_no"), F.lit(rules.UNKNOWN_STUDY).alias("code"))),
        F.when(F.size("_missing") > 0, F.struct(F.lit(2).alias("rule_no"), F.lit(rules.UNKNOWN_SITE).alias("code"))),
        F.when(user_code.isNotNull(), F.struct(F.lit(3).alias("rule_no"), user_code.alias("code"))),
    ), lambda f: f.isNotNull())
    exploded = rows.select("*", F.explode(failures).alias("f"))
    code = F.col("f.code")
    missing_out = F.when(code == rules.UNKNOWN_SITE, F.col("_missing")).otherwise(_empty())
    return exploded.select(
        "source_file", "row_idx", F.col("f.rule_no").alias("rule_no"), "row_number",
        F.col("user").alias("user_name"), "study", code.alias("error_code"), missing_out.alias("missing_sites"),
        _message(code, F.col("row_number"), F.col("study"), F.col("user"), missing_out,
                 rules.FLAT_SITE_MESSAGE).alias("message"))


def template_duplicates(template: DataFrame) -> DataFrame:
    """Repeated requests inside one file: same stripped user, study and sites."""
    return (template.select("source_file", "row_idx", clean("user_name").alias("user_name"),
                            clean("study").alias("study"), clean("site_access").alias("site_access"))
            .groupBy("source_file", "user_name", "study", "site_access")
            .agg(F.count("*").alias("_n"), F.array_sort(F.collect_list("row_idx")).alias("row_idxs"))
            .where(F.col("_n") >= 2).drop("_n"))
