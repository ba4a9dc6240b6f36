"""Queries over the customer export (``customer_records``).

Projections, null handling, string and date functions, deduplication and
sorting.  Each function takes ``(spark, data_dir, ...)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import has_word, nth_part, split_keep_empty
from tidemark.operators.components import connected_groups
from tidemark.operators.relational import pick_per_key
from tidemark.sources.files import read_csv_inferred
from tidemark.sources.tables import read_table


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_records")


def customer_contact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact columns, in a fixed order."""
    return customers(spark, data_dir).select(
        "customer_index", "customer_id", "first_name", "last_name", "email", "phone_1")


def customer_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """first_name, one space, last_name; NULL when either part is NULL."""
    c = customers(spark, data_dir)
    return c.select("customer_index",
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"))


def drop_customer_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column but city."""
    return customers(spark, data_dir).drop("city")


def customer_index_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_index as decimal text, other columns unchanged."""
    c = customers(spark, data_dir)
    return c.withColumn("customer_index", F.col("customer_index").cast("string"))


def customers_in_city_with_index(spark: SparkSession, data_dir: str, city: str = "North Lodaxford",
                                 index: str = "1") -> DataFrame:
    """Customers of one city (exact text) whose row number equals ``index``
    read as a number; a non-numeric ``index`` matches nothing."""
    c = customers(spark, data_dir)
    wanted = F.lit(index).try_cast("decimal(38,18)")
    return c.where((F.col("city") == F.lit(city)) & (F.col("customer_index") == wanted))


def customers_without_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a value in every column."""
    return customers(spark, data_dir).na.drop(how="any")


def customers_fill_unknown(spark: SparkSession, data_dir: str, fill: str = "Unknown") -> DataFrame:
    """NULL text fields become ``fill``; other types are untouched."""
    return customers(spark, data_dir).na.fill(fill)


def dedup_customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole record per distinct city value (NULL is one value)."""
    return customers(spark, data_dir).dropDuplicates(["city"])


def customers_sorted_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records, city descending in binary order, NULL cities last, and by
    customer_index within a city, so a large city spans several tasks."""
    return customers(spark, data_dir).orderBy(F.col("city").desc_nulls_last(), "customer_index")


def customer_last_name_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    c = customers(spark, data_dir)
    return c.select("customer_index", F.upper("last_name").alias("last_name_upper"))


def customer_city_initcap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each space-separated word capitalized, the rest lower case, spaces kept."""
    c = customers(spark, data_dir)
    return c.select("customer_index", F.initcap("city").alias("city_initcap"))


def company_first_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """The part of company before its first single space."""
    c = customers(spark, data_dir)
    return c.select("customer_index", nth_part(F.col("company"), " ", 0).alias("first_word"))


def company_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hyphen-separated part of company (0-based position)."""
    c = customers(spark, data_dir)
    parts = c.select("customer_index",
                     F.posexplode(split_keep_empty(F.col("company"), "-")).alias("part_index", "company_part"))
    return parts.select("customer_index", F.col("part_index").cast("int").alias("part_index"),
                        "company_part")


def customers_with_company_word(spark: SparkSession, data_dir: str, word: str = "Group") -> DataFrame:
    """Whether one space-separated word of company equals ``word``."""
    c = customers(spark, data_dir)
    return c.select("customer_index", has_word(F.col("company"), word).alias("has_word"))


def subscription_age_days(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Days from subscription_date to ``as_of`` (default: today, one value per run)."""
    c = customers(spark, data_dir)
    ref = F.current_date() if as_of is None else F.lit(as_of)
    return c.select("customer_index", "subscription_date",
                    F.datediff(ref, F.col("subscription_date")).alias("age_days"))


def subscription_week_window(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    c = customers(spark, data_dir)
    return c.select("customer_index",
                    F.date_sub("subscription_date", days).alias("week_before"),
                    F.date_add("subscription_date", days).alias("week_after"))


def subscription_date_us_format(spark: SparkSession, data_dir: str) -> DataFrame:
    c = customers(spark, data_dir)
    return c.select("customer_index", F.date_format("subscription_date", "MM/dd/yyyy").alias("formatted"))


def customer_dedup_by_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per customer_id: the smallest customer_index, email
    normalized, with the number of copies and of distinct emails."""
    c = customers(spark, data_dir).withColumn("email", F.lower(F.trim("email"))).repartition("customer_id")
    values = ["customer_index", "first_name", "last_name", "company", "city", "country",
              "email", "subscription_date"]
    picked = pick_per_key(c, ["customer_id"], [F.col("customer_index")], values[1:], largest=False,
                          extra_aggs=[F.count(F.lit(1)).alias("copies"),
                                      F.count_distinct("email").alias("email_variants"),
                                      F.min("customer_index").alias("customer_index")])
    return picked.select("customer_id", *values, "copies", "email_variants")


def phone_number(phone: Column) -> Column:
    """The digits of a phone number, without extension and country code +1."""
    marked = F.regexp_replace(F.regexp_replace(phone, "[xX](?s:.*)", ""), "[^0-9+]", "")
    return F.regexp_replace(F.regexp_replace(marked, r"^\+1", ""), "[^0-9]", "")


def resolve_identities(records: DataFrame) -> DataFrame:
    """Which of the ``records`` belong to one person.

    Records that share an id, an email address or a phone number are one person,
    through any chain of such records.  NULL and empty values link nothing.  Every
    record is linked with the first record of each value that it holds, so a value
    in very many records gives one link for each of them, not one for each pair.
    Every table here has a row for each record or value, so none is broadcast.
    """
    value = lambda kind, text: F.struct(F.lit(kind).alias("kind"), text.alias("text"))
    values = records.select("customer_index", F.inline(F.array(
        value("id", F.col("customer_id")), value("email", F.lower(F.trim("email"))),
        value("phone", phone_number(F.col("phone_1"))), value("phone", phone_number(F.col("phone_2"))))))
    values = values.where("text != ''").repartition("kind", "text")
    first = values.groupBy("kind", "text").agg(F.min("customer_index").alias("a"), F.max("customer_index").alias("last")).where("a != last")
    links = values.join(first.hint("merge"), ["kind", "text"]).where("a != customer_index").select("a", F.col("customer_index").alias("b"))
    groups = connected_groups(links).toDF("customer_index", "person_index")
    placed = (records.select("customer_index").join(groups.hint("merge"), "customer_index", "left")
              .select("customer_index", F.coalesce("person_index", "customer_index").alias("person_index")))
    sizes = placed.groupBy("person_index").agg(F.count("*").alias("records"))
    return placed.join(sizes.hint("merge"), "person_index").select(
        "customer_index", "person_index", "records")


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind every customer record and the number of that person's records."""
    return resolve_identities(customers(spark, data_dir))


def customer_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per country and subscription year."""
    c = customers(spark, data_dir)
    return (c.groupBy("country", F.year("subscription_date").alias("subscription_year"))
            .agg(F.count_distinct("customer_id").alias("customers")))


def scan_customer_export(spark: SparkSession, path: str) -> DataFrame:
    """A headed customer CSV export with types inferred from its content.

    Integer columns are widened to bigint so row numbers keep one type
    whatever their size; text stays text (phone formats, the word 'null'),
    and empty fields read as NULL.
    """
    return read_csv_inferred(spark, path, widen_integers=True)


# ----------------------------------------------------------------------
# Reference SQL (DuckDB) for the customer queries, over a view per table.

CUSTOMER_CONTACT_COLUMNS_SQL = """
SELECT customer_index, customer_id, first_name, last_name, email, phone_1 FROM customer_records
"""

CUSTOMER_FULL_NAME_SQL = """
SELECT customer_index, first_name || ' ' || last_name AS full_name FROM customer_records
"""

DROP_CUSTOMER_CITY_SQL = """
SELECT customer_index, customer_id, first_name, last_name, company, country, phone_1, phone_2,
       email, subscription_date, website
FROM customer_records
"""

CUSTOMER_INDEX_AS_TEXT_SQL = """
SELECT CAST(customer_index AS VARCHAR) AS customer_index, customer_id, first_name, last_name,
       company, city, country, phone_1, phone_2, email, subscription_date, website
FROM customer_records
"""

CUSTOMERS_IN_CITY_WITH_INDEX_SQL = """
SELECT * FROM customer_records
WHERE city = 'North Lodaxford' AND customer_index = TRY_CAST('1' AS BIGINT)
"""

CUSTOMERS_WITHOUT_NULLS_SQL = """
SELECT * FROM customer_records
WHERE customer_index IS NOT NULL AND customer_id IS NOT NULL AND first_name IS NOT NULL
  AND last_name IS NOT NULL AND company IS NOT NULL AND city IS NOT NULL
  AND country IS NOT NULL AND phone_1 IS NOT NULL AND phone_2 IS NOT NULL
  AND email IS NOT NULL AND subscription_date IS NOT NULL AND website IS NOT NULL
"""

CUSTOMERS_FILL_UNKNOWN_SQL = """
SELECT customer_index, coalesce(customer_id, 'Unknown') AS customer_id,
       coalesce(first_name, 'Unknown') AS first_name, coalesce(last_name, 'Unknown') AS last_name,
       coalesce(company, 'Unknown') AS company, coalesce(city, 'Unknown') AS city,
       coalesce(country, 'Unknown') AS country, coalesce(phone_1, 'Unknown') AS phone_1,
       coalesce(phone_2, 'Unknown') AS phone_2, coalesce(email, 'Unknown') AS email,
       subscription_date, coalesce(website, 'Unknown') AS website
FROM customer_records
"""

CUSTOMERS_SORTED_BY_CITY_SQL = """
SELECT * FROM customer_records ORDER BY city DESC NULLS LAST
"""

CUSTOMER_LAST_NAME_UPPER_SQL = """
SELECT customer_index, upper(last_name) AS last_name_upper FROM customer_records
"""

CUSTOMER_CITY_INITCAP_SQL = """
SELECT customer_index,
       array_to_string(list_transform(string_split(city, ' '),
                                      lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') AS city_initcap
FROM customer_records
"""

COMPANY_FIRST_WORD_SQL = """
SELECT customer_index, string_split(company, ' ')[1] AS first_word FROM customer_records
"""

COMPANY_NAME_PARTS_SQL = """
SELECT customer_index, CAST(unnest(range(len(parts))) AS INTEGER) AS part_index,
       unnest(parts) AS company_part
FROM (SELECT customer_index, string_split(company, '-') AS parts
      FROM customer_records WHERE company IS NOT NULL)
"""

CUSTOMERS_WITH_COMPANY_WORD_SQL = """
SELECT customer_index, list_contains(string_split(company, ' '), 'Group') AS has_word
FROM customer_records
"""

SUBSCRIPTION_AGE_DAYS_SQL = """
SELECT customer_index, subscription_date,
       CAST(current_date - subscription_date AS INTEGER) AS age_days
FROM customer_records
"""

SUBSCRIPTION_WEEK_WINDOW_SQL = """
SELECT customer_index, subscription_date - 7 AS week_before, subscription_date + 7 AS week_after
FROM customer_records
"""

SUBSCRIPTION_DATE_US_FORMAT_SQL = """
SELECT customer_index, strftime(subscription_date, '%m/%d/%Y') AS formatted FROM customer_records
"""

CUSTOMER_DEDUP_BY_IDENTITY_SQL = """
WITH c AS (SELECT *, lower(trim(email)) AS em FROM customer_records),
agg AS (SELECT customer_id, count(*) AS copies, count(DISTINCT em) AS email_variants
        FROM c GROUP BY customer_id)
SELECT c.customer_id, customer_index, first_name, last_name, company, city, country,
       em AS email, subscription_date, copies, email_variants
FROM c JOIN agg ON c.customer_id = agg.customer_id
QUALIFY row_number() OVER (PARTITION BY c.customer_id ORDER BY customer_index) = 1
"""

CUSTOMER_COUNTRY_COUNTS_SQL = """
SELECT country, CAST(year(subscription_date) AS INTEGER) AS subscription_year,
       count(DISTINCT customer_id) AS customers
FROM customer_records GROUP BY 1, 2
"""

SCAN_CUSTOMER_CSV_INFERRED_SQL = "SELECT * FROM customer_records"
