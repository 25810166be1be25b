"""Export views of report tables: Russian headers, display widths.

The export view is the last step before writing: NULL becomes a blank,
booleans the words да/нет, lists joined text, and column names the
sheet's Russian headers.  Headers contain dots and commas, so nothing runs
on the view after it is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Russian headers of listing and report columns.
REPORT_LABELS = {
    "complectation": "Комплектация",
    "condition": "Состояние/пробег",
    "dealer": "Имя дилера",
    "for_order": "Под заказ",
    "in_stock": "Наличие",
    "link": "Ссылка",
    "mark_model": "Марка, модель",
    "max_price": "Макс. цена",
    "max_price_difference": "Разница макс. цена",
    "min_price_no_discount": "Мин. цена без скидок",
    "min_price_no_discount_difference": "Разница мин. цена без скидок",
    "min_price_with_discount": "Мин. цена со скидками",
    "min_price_with_discount_difference": "Разница мин. цена со скидками",
    "modification": "Модификация",
    "photos": "Количество фото",
    "position_actual": "Позиция по актуальности",
    "position_price": "Позиция по цене",
    "position_total": "Позиция общая",
    "price_no_discount": "Цена без скидок",
    "price_no_discount_difference": "Разница цены без скидок",
    "price_with_discount": "Цена со скидками",
    "price_with_discount_difference": "Разница цены со скидками",
    "region": "Регион",
    "services": "Услуги",
    "stock": "В наличии",
    "tags": "Стикеры",
    "with_nds": "Цена с НДС",
    "year": "Год",
}

# Headers of market-size tables; the per-make count gets a header of its own
# so that the two counts stay distinguishable.
COUNT_LABELS = {
    "region": "Регион",
    "goods_type": "GoodsType",
    "type_of_vehicle": "TypeOfVehicle",
    "body_type": "BodyType",
    "url": "Ссылка",
    "total_count": "Количество",
    "mark": "Марка",
    "count": "Количество по марке",
}

YES_WORD, NO_WORD = "да", "нет"
LIST_SEPARATOR = " | "

# Fixed display widths: links, and price, stock and position columns.
LINK_WIDTH = 20
NUMBER_WIDTH = 13


def _as_text(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.BooleanType):
        text = F.when(c, F.lit(YES_WORD)).when(~c, F.lit(NO_WORD))
    elif isinstance(field.dataType, T.ArrayType):
        text = F.array_join(c, LIST_SEPARATOR)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def localize(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Export view: every value as text, NULL blank, headers translated;
    columns without a label keep their name."""
    return df.select(*[_as_text(f).alias(labels.get(f.name, f.name)) for f in df.schema.fields])


def fixed_width(name: str, labels: dict[str, str] = REPORT_LABELS) -> int | None:
    header = labels.get(name, name)
    if header == labels.get("link"):
        return LINK_WIDTH
    if "цен" in header.lower() or header in (labels.get("stock"), labels.get("for_order")) or "Позиция" in header:
        return NUMBER_WIDTH
    return None


def column_widths(report: DataFrame, by: list[str]) -> DataFrame:
    """Display width of every report column per sheet (``by``): the longest
    value plus two, or the fixed width of link, price, stock and position
    columns."""
    cols = [f for f in report.schema.fields if f.name not in by]
    longest = report.groupBy(*by).agg(*[F.max(F.length(_as_text(f))).alias(f.name) for f in cols]).unpivot(
        by, [f.name for f in cols], "column", "longest")
    fixed = F.lit(None).cast("int")
    for f in cols:
        w = fixed_width(f.name)
        if w is not None:
            fixed = F.when(F.col("column") == f.name, F.lit(w)).otherwise(fixed)
    return longest.select(*by, "column", F.coalesce(fixed, F.col("longest") + 2).cast("int").alias("width"))
