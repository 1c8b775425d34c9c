"""Row validation: each row gets an ordered list of (field, rule) errors, and rows split
into accepted and quarantined. Rules are built from column expressions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodestone.functions.columns import blank, finite, parse_number, strip_space

ERROR_TYPE = T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("rule", T.StringType())]))


def error(field: str, rule: str, failed: Column) -> Column:
    """One possible error: the struct when `failed` holds, else null."""
    return F.when(failed, F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule")))


def collect_errors(checks: Sequence[Column]) -> Column:
    """The failed checks in the given order, as array<struct<field, rule>> (empty when valid)."""
    if not checks:
        return F.array().cast(ERROR_TYPE)
    return F.array_compact(F.array(*checks)).cast(ERROR_TYPE)


def schema_checks(
    df: DataFrame,
    required: Sequence[str],
    max_lengths: dict[str, int],
    known_code: Column | None = None,
    code_column: str = "asx_code",
) -> list[Column]:
    """Checks from the declared schema, in column order: `required` (null, or blank text),
    `max_length` (trimmed text longer than its limit, in characters) and, when `known_code`
    is given, `unknown_company` for a present code without an exact match."""
    checks: list[Column] = []
    for field in df.schema.fields:
        name = field.name
        c = F.col(name)
        is_text = isinstance(field.dataType, T.StringType)
        if name in required:
            checks.append(error(name, "required", blank(c) if is_text else c.isNull()))
        if is_text and name in max_lengths:
            checks.append(
                error(name, "max_length", c.isNotNull() & (F.char_length(strip_space(c)) > max_lengths[name]))
            )
        if known_code is not None and name == code_column:
            checks.append(error(name, "unknown_company", ~blank(c) & ~known_code))
    return checks


def rule_checks(columns: Sequence[str], rules: Sequence[tuple[str, str, object]], partial: bool = False) -> list[Column]:
    """Checks for (field, rule, limit), in the order given; fields that aren't among `columns` are left out.

    `required` fails for null and blank text, `max_length` for text that has more characters than the limit,
    outer white space included, `choice` for a value that isn't among those of the limit, and `type` for text
    that doesn't read as the SQL type named by the limit. Null breaks no rule but `required`; in `partial`
    rows it means that the field was not sent, and breaks none."""
    tests = {
        "required": lambda c, _: c.isNotNull() & blank(c) if partial else blank(c),
        "max_length": lambda c, limit: F.char_length(c) > limit,
        "choice": lambda c, limit: ~c.isin(*limit),
        "type": lambda c, limit: c.isNotNull() & c.try_cast(limit).isNull(),
    }
    return [error(field, rule, tests[rule](F.col(field), limit)) for field, rule, limit in rules if field in columns]


def clean_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every listed measure as a clean double: numbers keep their value with NaN and
    infinities made null; text takes its leading numeric prefix (`12abc` is 12, `1,000`
    is 1, `$5`, '' and `Infinity` are null)."""
    out = []
    for name in df.columns:
        if name not in columns:
            out.append(F.col(name))
            continue
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.StringType):
            out.append(parse_number(F.col(name)).alias(name))
        else:
            out.append(finite(F.col(name).cast("double")).alias(name))
    return df.select(*out)


# Characters JavaScript's \s matches, for the contact-form rules.
JS_SPACE = "\\t\\n\\x0b\\x0c\\r\\x20\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff"

# Contact-form patterns: names (letters, white space, apostrophes, hyphens), email, phone.
LEAD_NAME = f"^[a-zA-Z{JS_SPACE}'-]+\\z"
LEAD_EMAIL = f"^[^{JS_SPACE}@]+@[^{JS_SPACE}@]+\\.[^{JS_SPACE}@]+\\z"
LEAD_PHONE = (
    f"^(\\+[0-9]{{1,2}}[{JS_SPACE}]?)?\\(?[0-9]{{3}}\\)?[{JS_SPACE}.-]?[0-9]{{3}}[{JS_SPACE}.-]?[0-9]{{4,5}}\\z"
)

LEAD_FIELDS = [
    "message",
    "first_name",
    "last_name",
    "phone_number",
    "email",
    "state",
    "country",
    "referred_by",
    "commodity_type1",
    "commodity_type2",
    "commodity_type3",
    "investment_criteria",
]
LEAD_LETTERS_ONLY = ["first_name", "last_name", "state", "country", "referred_by"]


def validate_leads(leads: DataFrame) -> DataFrame:
    """Contact-form leads, one error per field: `required` (null or blank), then
    `letters_only`, `email_format` or `phone_format`, a later failing rule replacing an
    earlier one. Returns one row per failing (id, field)."""
    per_field = []
    for name in LEAD_FIELDS:
        c = F.col(name)
        nonempty = c.isNotNull() & (c != "")
        rule = F.when(c.isNull() | ~c.rlike(f"[^{JS_SPACE}]"), F.lit("required"))
        if name in LEAD_LETTERS_ONLY:
            rule = F.when(nonempty & ~c.rlike(LEAD_NAME), F.lit("letters_only")).otherwise(rule)
        if name == "email":
            rule = F.when(nonempty & ~c.rlike(LEAD_EMAIL), F.lit("email_format")).otherwise(rule)
        if name == "phone_number":
            rule = F.when(nonempty & ~c.rlike(LEAD_PHONE), F.lit("phone_format")).otherwise(rule)
        per_field.append(F.struct(F.lit(name).alias("field"), rule.alias("rule")))
    return (
        leads.select("id", F.explode(F.array(*per_field)).alias("_e"))
        .where(F.col("_e.rule").isNotNull())
        .select("id", "_e.field", "_e.rule")
    )


def split_valid(validated: DataFrame, errors: str = "errors") -> tuple[DataFrame, DataFrame]:
    ok = F.size(F.col(errors)) == 0
    return validated.where(ok).drop(errors), validated.where(~ok)


def validate_table(
    df: DataFrame,
    required: Sequence[str],
    max_lengths: dict[str, int],
    known_codes: DataFrame | None = None,
    code_column: str = "asx_code",
) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): rules from the declared schema (required, max_length and,
    with `known_codes`, unknown_company), each quarantined row carrying its ordered
    `errors`. Accepted plus quarantined equals the input."""
    known = None
    rows = df
    if known_codes is not None:
        codes = known_codes.select(code_column).where(F.col(code_column).isNotNull()).distinct()
        rows = df.join(codes.withColumn("_known", F.lit(True)), code_column, "left")
        known = F.coalesce(F.col("_known"), F.lit(False))
    checks = schema_checks(df, required, max_lengths, known_code=known, code_column=code_column)
    validated = rows.select(*df.columns, collect_errors(checks).alias("errors"))
    return split_valid(validated)
