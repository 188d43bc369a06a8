"""Match generic names that refer to the same formulation, so its volume isn't split across name variants.

Names match if they list the same ingredients in the same salt forms. Matching ignores case, punctuation, ingredient
order, "X (AS SALT)" versus "X SALT", and grade annotations. A different salt or an extra ingredient is a different
formulation. Fuzzy matching is deliberately avoided: VITAMIN B1 and VITAMIN B6 are one edit apart.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    format_string,
    lit,
    min_by,
    nullif,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from lotwise import plant
from lotwise.functions.cells import upper_case
from lotwise.functions.dates import date_id_to_date, date_id_to_quarter
from lotwise.operators.measures import get_planned_batches
from lotwise.reports.demand import pareto, planned_units
from lotwise.star import Star

# Words that link an ingredient to its salt, or describe its grade, water content or pharmacopoeia.
DESCRIPTIVE_WORDS = (
    *("AS", "MICRONISED", "MICRONIZED"),
    *(
        "ANHYDROUS",
        "HEMIHYDRATE",
        "MONOHYDRATE",
        "SESQUIHYDRATE",
        "DIHYDRATE",
        "TRIHYDRATE",
    ),
    *("BP", "EP", "USP"),
)
# Common abbreviations of salts.
ABBREVIATIONS = {"HCL": "HYDROCHLORIDE", "HBR": "HYDROBROMIDE"}

_INGREDIENT_SEPARATOR = r"[+&;]|\b(?:AND|WITH)\b"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"


def parse_ingredients(generic_name: Column) -> Column:
    """The ingredients that a generic lists, in upper case and with their salts: 'Zinc (as oxide)' is 'ZINC OXIDE'."""

    def normalize_ingredient(text: Column) -> Column:
        words = F.filter(
            split(text, _WORD_SEPARATOR),
            lambda word: ~word.isin("", *DESCRIPTIVE_WORDS),
        )
        return array_join(words, " ")

    expanded_name = upper_case(generic_name)
    for abbreviation, expansion in ABBREVIATIONS.items():
        expanded_name = regexp_replace(expanded_name, rf"\b{abbreviation}\b", expansion)
    return array_remove(
        transform(split(expanded_name, _INGREDIENT_SEPARATOR), normalize_ingredient), ""
    )


def _sort_words(ingredient: Column) -> Column:
    return array_join(array_sort(split(ingredient, " ")), " ")


def formulation_key(generic_name: Column) -> Column:
    """Build a match key for a formulation by sorting the words in each ingredient, then the ingredients."""
    ingredients = array_sort(transform(parse_ingredients(generic_name), _sort_words))
    return coalesce(nullif(array_join(ingredients, " + "), lit("")), generic_name)


def _canonical_name(units_col: str) -> Column:
    """Return an aggregate expression that picks the name with the most units, breaking ties by ascending name."""
    return min_by("generic_name", struct(-col(units_col), "generic_name"))


def match_equivalent_generics(star: Star) -> DataFrame:
    """Return the generics that share a formulation with another, and the `canonical_name` to report them under.

    Each row has the generic's blended batch count, planned units and share of all planned units, plus totals for the
    whole formulation. Matching is by key equality on one row per generic, which avoids pairwise comparison.
    """
    volumes = (
        get_planned_batches(star.fact, star.job_orders)
        .groupBy("product_id")
        .agg(count("*").alias("batches"), F.sum("batch_size").alias("units"))
    )
    generics = (
        star.products.join(volumes, "product_id", "left")
        .fillna(0, ["batches", "units"])
        .groupBy("generic_name")
        .agg(
            F.sum("batches").alias("batch_count"), F.sum("units").alias("planned_units")
        )
        .withColumns(
            {
                "formulation": formulation_key(col("generic_name")),
                "all_units": F.sum("planned_units").over(Window.partitionBy()),
            }
        )
    )
    formulation_window = Window.partitionBy("formulation")
    combined_units = F.sum("planned_units").over(formulation_window)
    matched = generics.select(
        "generic_name",
        _canonical_name("planned_units")
        .over(formulation_window)
        .alias("canonical_name"),
        count("*").over(formulation_window).alias("wordings"),
        "batch_count",
        "planned_units",
        try_divide(col("planned_units") * 100.0, "all_units").alias("share_pct"),
        combined_units.alias("combined_units"),
        try_divide(combined_units * 100.0, "all_units").alias("combined_share_pct"),
    )
    return matched.filter(col("wordings") > 1).orderBy(
        desc("combined_units"), "canonical_name", "generic_name"
    )


def formulation_pareto(
    star: Star, year: int = plant.REPORT_YEAR, n: int = 20
) -> DataFrame:
    """Return a Pareto ranking of the year's planned volume, with equivalent names merged into one formulation."""
    formulations = (
        planned_units(star, ["generic_name"], year)
        .groupBy(formulation_key(col("generic_name")).alias("formulation"))
        .agg(
            _canonical_name("total_units").alias("generic_name"),
            count("*").alias("wordings"),
            F.sum("total_units").alias("total_units"),
        )
    )
    return pareto(formulations.drop("formulation"), n).orderBy("rank")


def _product_ingredients(products: DataFrame) -> DataFrame:
    """Return each product's distinct `ingredients`. Names differing only in word order map to the one that sorts first."""
    exploded = products.select(
        "product_id", explode(parse_ingredients(col("generic_name"))).alias("wording")
    )
    normalized = exploded.withColumn(
        "name", F.min("wording").over(Window.partitionBy(_sort_words(col("wording"))))
    )
    return normalized.groupBy("product_id").agg(
        collect_set("name").alias("ingredients")
    )


def ingredient_demand(star: Star) -> DataFrame:
    """Aggregate planned units by active ingredient and blending quarter, for purchasing and safety stock planning.

    A batch counts in full under each of its ingredients, so a quarter's `exposure_pct` can add up to more than 100.
    Batches are aggregated by product before the products are exploded into ingredients.
    """
    period_cols = F.year(date_id_to_date("date_id")).alias("year"), date_id_to_quarter(
        "date_id"
    ).alias("number")
    volumes = (
        get_planned_batches(star.fact, star.job_orders)
        .groupBy("product_id", *period_cols)
        .agg(count("*").alias("batches"), F.sum("batch_size").alias("units"))
        .withColumn("quarter", format_string("%d-Q%d", "year", "number"))
        .withColumn("of_quarter", F.sum("units").over(Window.partitionBy("quarter")))
    )
    is_combination = size("ingredients") > 1
    units = col("units")
    return (
        volumes.join(_product_ingredients(star.products), "product_id")
        .withColumn("ingredient", explode("ingredients"))
        .groupBy("ingredient", "quarter")
        .agg(
            F.sum("batches").alias("batch_count"),
            count("*").alias("product_count"),
            F.sum(when(is_combination, 0).otherwise(units)).alias("single_units"),
            F.sum(when(is_combination, units).otherwise(0)).alias("combination_units"),
            try_divide(F.sum(units) * 100.0, F.max("of_quarter")).alias("exposure_pct"),
        )
        .orderBy("quarter", desc("exposure_pct"), "ingredient")
    )
