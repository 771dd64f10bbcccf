"""Validation of stored tables against their declared rules.

Each table has a spec of NOT NULL, length, precision and foreign-key rules. One
pass over a table marks every row with the rules it breaks, with one look-up per
foreign key. A bad row never stops a load: valid rows, rejects and the list of
broken rules are all taken from the marked rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class ForeignKey:
    column: str
    table: str
    ref_column: str


@dataclass
class TableSpec:
    name: str
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    decimals: dict[str, tuple[int, int]] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()


SPECS: tuple[TableSpec, ...] = (
    TableSpec("tender_results", ("deal_id",), ("deal_id",),
              {"provider_stir": 9, "customer_name": 500, "provider_name": 500, "region": 100},
              {"start_cost": (18, 2), "deal_cost": (18, 2)},
              (ForeignKey("provider_stir", "companies", "stir"),)),
    TableSpec("companies", ("stir",), ("stir", "canonical_name"),
              {"stir": 9, "canonical_name": 500, "region": 100, "rating_letter": 5},
              {"rating_score": (6, 2), "total_contract_value": (18, 2), "avg_discount_pct": (5, 2)}),
    TableSpec("company_ratings", ("company_stir", "criterion_code", "rating_date"),
              ("company_stir", "criterion_code"),
              {"company_stir": 9, "criterion_code": 200},
              {"earned_points": (6, 2), "max_points": (6, 2)},
              (ForeignKey("company_stir", "companies", "stir"),
               ForeignKey("criterion_code", "rating_criteria", "criterion_code"))),
    TableSpec("rating_criteria", ("criterion_code",), ("criterion_code", "category_code", "name_uz"),
              {"criterion_code": 200}, {"max_points": (6, 2)},
              (ForeignKey("category_code", "rating_categories", "category_code"),)),
    TableSpec("rating_categories", ("category_code",), ("category_code", "name_uz", "display_order")),
)


def row_key(key: tuple[str, ...]) -> Column:
    """Key columns joined with '|' (dates in ISO form, NULL as '')."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])


def _violation(rule: str, column: str, cond: Column) -> Column:
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))


def checked(df: DataFrame, spec: TableSpec, tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of one table with ``broken``, the rules that each of them breaks."""
    columns, checks = df.columns, []
    for c in spec.not_null:
        checks.append(_violation("not_null", c, F.col(c).isNull()))
    for c, n in spec.max_length.items():
        checks.append(_violation("length", c, F.length(F.col(c)) > n))
    for c, (p, s) in spec.decimals.items():
        checks.append(_violation("precision", c, F.col(c).isNotNull() & F.col(c).try_cast(f"decimal({p},{s})").isNull()))
    for n, fk in enumerate(spec.foreign_keys):
        found = f"_found{n}"
        known = tables[fk.table].select(F.col(fk.ref_column).alias(found)).where(F.col(found).isNotNull()).distinct()
        df = df.join(known, F.col(fk.column) == F.col(found), "left")
        checks.append(_violation("foreign_key", fk.column, F.col(fk.column).isNotNull() & F.col(found).isNull()))
    return df.select(*columns, F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("broken"))


def broken_rules(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per checked row, broken rule and column."""
    return (rows.select(row_key(spec.key).alias("row_key"), F.explode("broken").alias("v"))
            .select(F.lit(spec.name).alias("table_name"), "row_key", "v.rule", "v.column_name"))


def conform_tables(tables: dict[str, DataFrame], specs=SPECS) -> DataFrame:
    """Every broken rule of every table, one row per row, rule and column."""
    return reduce(DataFrame.unionByName, [broken_rules(checked(tables[spec.name], spec, tables), spec)
                                          for spec in specs if spec.name in tables])


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with an array of reasons) of a checked table."""
    reasons = F.array_sort(F.transform("broken", lambda v: F.concat_ws(":", v["rule"], v["column_name"])))
    good = F.size("broken") == 0
    return rows.where(good).drop("broken"), rows.where(~good).withColumn("reasons", reasons).drop("broken")
