"""DuckDB SQL stating what the jobs compute.

Each constant is a complete query over the source tables, registered as
views under their table names.  The tests run these in DuckDB and compare
them with the Spark jobs row by row.  They share common table
expressions for the staging and mart models.

DuckDB divides decimals as doubles, so exact half-up rounding of a
quotient uses integer arithmetic on scaled operands (``_round_div``).
"""

from __future__ import annotations

from ledgerstar.plans.checks import declared_checks, model_keys


def _round_div(num: str, den: str, places: int, scale: int = 4, scale_by: int = 1) -> str:
    """Exact half-up rounding of num x scale_by / den; NULL when den is NULL or 0."""
    a = f"CAST(CAST(({num}) AS DECIMAL(38,{scale})) * {10 ** scale} AS HUGEINT)"
    b = f"CAST(CAST(({den}) AS DECIMAL(38,{scale})) * {10 ** scale} AS HUGEINT)"
    f = 2 * scale_by * 10 ** places
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE "
            f"sign({a}) * sign({b}) * ((abs({a}) * {f} + abs({b})) // (2 * abs({b}))) * {unit} END)")


_RATING_FILES = r"^ratings/(?:[^/]*/)*[^/]*\.csv$"
_INT_TEXT = r"[+-]?[0-9]+"
_DEC_TEXT = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"

STAGING_LINES = """
stg_sales_order AS (
  SELECT d.sales_order_detail_id, d.sales_order_id, h.sales_order_number,
         CAST(h.order_date AS DATE) AS order_date, CAST(h.due_date AS DATE) AS due_date,
         CAST(h.ship_date AS DATE) AS ship_date, h.online_order_flag <> 0 AS online_order_flag,
         h.customer_id, h.sales_person_id, h.territory_id, d.product_id,
         CAST(COALESCE(d.order_qty, 0) AS INTEGER) AS order_qty,
         CAST(COALESCE(d.unit_price, 0) AS DECIMAL(19,4)) AS unit_price,
         CAST(COALESCE(d.unit_price_discount, 0) AS DECIMAL(19,4)) AS unit_price_discount,
         CAST(ROUND(CAST(CAST(COALESCE(d.order_qty, 0) AS DECIMAL(10,0)) * COALESCE(d.unit_price, 0)
                         AS DECIMAL(28,4))
                    * CAST(1 - COALESCE(d.unit_price_discount, 0) AS DECIMAL(9,4)), 4)
              AS DECIMAL(38,4)) AS line_total,
         CAST(COALESCE(h.sub_total, 0) AS DECIMAL(19,4)) AS sub_total,
         CAST(COALESCE(h.tax_amt, 0) AS DECIMAL(19,4)) AS tax_amt,
         CAST(COALESCE(h.freight, 0) AS DECIMAL(19,4)) AS freight,
         CAST(COALESCE(h.total_due, 0) AS DECIMAL(19,4)) AS total_due
  FROM sales_order_detail d JOIN sales_order_header h ON d.sales_order_id = h.sales_order_id
  WHERE h.status = 5
),
bounds AS (SELECT min(order_date) AS s, max(order_date) AS e FROM stg_sales_order),
stg_date AS (
  SELECT CAST(s + CAST(i AS INTEGER) AS DATE) AS date_day
  FROM bounds, range(0, COALESCE(e - s + 1, 0)) r(i) WHERE s IS NOT NULL
)"""

RATES = """
landed_rates AS (
  SELECT CAST(r.effectiveDate AS DATE) AS date, upper(trim(currency)) AS currency,
         CAST(r.mid AS DECIMAL(10,4)) AS rate
  FROM (SELECT currency, unnest(from_json(body,
          '{"rates":[{"effectiveDate":"VARCHAR","mid":"DECIMAL(20,10)"}]}').rates) AS r
        FROM rate_response WHERE status = 200)
),
pub_day AS (SELECT currency, date AS rate_date, max(rate) AS rate FROM landed_rates GROUP BY 1, 2),
published AS (
  SELECT currency, rate_date, rate,
         CASE WHEN rate IS NULL OR lag(rate) OVER w IS NULL THEN 'UNKNOWN'
              WHEN rate > lag(rate) OVER w THEN 'INCREASE'
              WHEN rate < lag(rate) OVER w THEN 'DECREASE' ELSE 'STABLE' END AS direction
  FROM pub_day WINDOW w AS (PARTITION BY currency ORDER BY rate_date)
),
usd_published AS (SELECT * FROM published WHERE currency = 'USD'),
stg_exchange_rate AS (
  SELECT d.date_day, CAST(p.rate AS DECIMAL(10,4)) AS usd_pln_rate,
         p.direction AS rate_change_direction
  FROM stg_date d ASOF LEFT JOIN usd_published p ON d.date_day >= p.rate_date
),
daily_rates AS (
  SELECT c.currency, d.date_day, p.rate, p.direction, p.rate_date AS source_date
  FROM (SELECT DISTINCT currency FROM published) c CROSS JOIN stg_date d
  ASOF LEFT JOIN published p ON p.currency = c.currency AND d.date_day >= p.rate_date
)"""

CALENDAR = """
dim_date AS (
  SELECT CAST(year(date_day) * 10000 + month(date_day) * 100 + day(date_day) AS INTEGER) AS date_key,
         date_day AS full_date, CAST(year(date_day) AS INTEGER) AS year,
         CASE WHEN month(date_day) <= 6 THEN 1 ELSE 2 END AS half_year,
         CAST(quarter(date_day) AS INTEGER) AS quarter, CAST(month(date_day) AS INTEGER) AS month,
         strftime(date_day, '%B') AS month_name, strftime(date_day, '%b') AS month_short,
         CAST(day(date_day) AS INTEGER) AS day_of_month, strftime(date_day, '%A') AS day_name,
         CAST(isodow(date_day) AS INTEGER) AS day_of_week,
         CAST(dayofyear(date_day) AS INTEGER) AS day_of_year,
         CAST(week(date_day) AS INTEGER) AS week_of_year,
         'Q' || quarter(date_day) || ' ' || year(date_day) AS quarter_label,
         isodow(date_day) >= 6 AS is_weekend
  FROM stg_date
)"""

FACT = """
fact_sales AS (
  SELECT l.sales_order_detail_id AS sales_fact_key, dd.date_key AS order_date_key,
         l.product_id AS product_key, COALESCE(l.sales_person_id, -1) AS salesperson_key,
         l.territory_id AS territory_key, l.sales_order_id, l.sales_order_number,
         l.online_order_flag, CAST(l.order_qty AS INTEGER) AS order_qty,
         CAST(l.unit_price AS DECIMAL(10,2)) AS unit_price,
         CAST(l.unit_price_discount AS DECIMAL(5,4)) AS unit_price_discount,
         CAST(l.line_total AS DECIMAL(18,4)) AS line_total,
         CAST(CASE WHEN r.usd_pln_rate IS NULL THEN 0
                   ELSE ROUND(CAST(l.line_total AS DECIMAL(18,4)) * r.usd_pln_rate, 4) END
              AS DECIMAL(18,4)) AS line_total_pln,
         r.usd_pln_rate, COALESCE(r.rate_change_direction, 'UNKNOWN') AS rate_change_direction,
         CAST(l.sub_total AS DECIMAL(18,4)) AS order_sub_total,
         CAST(l.tax_amt AS DECIMAL(18,4)) AS order_tax_amt,
         CAST(l.freight AS DECIMAL(18,4)) AS order_freight,
         CAST(l.total_due AS DECIMAL(18,4)) AS order_total_due
  FROM stg_sales_order l JOIN dim_date dd ON l.order_date = dd.full_date
  LEFT JOIN stg_exchange_rate r ON r.date_day = l.order_date
)"""

_MARGIN = _round_div("p.lp - p.sc", "p.lp", 2, scale_by=100)

PRODUCTS = f"""
ratings AS (
  SELECT * FROM product_rating WHERE regexp_full_match(source_file, '{_RATING_FILES}')
),
rating_parsed AS (
  SELECT trim(productid) AS pid, nullif(trim(rating_product), '') AS rp,
         nullif(trim(rating_overall), '') AS ro
  FROM ratings
),
rating_good AS (
  SELECT TRY_CAST(pid AS BIGINT) AS product_id, TRY_CAST(rp AS DECIMAL(30,10)) AS rp,
         TRY_CAST(ro AS DECIMAL(30,10)) AS ro
  FROM rating_parsed
  WHERE pid IS NOT NULL AND pid <> '' AND regexp_full_match(pid, '{_INT_TEXT}')
    AND (rp IS NULL OR regexp_full_match(rp, '{_DEC_TEXT}'))
    AND (ro IS NULL OR regexp_full_match(ro, '{_DEC_TEXT}'))
),
rating_sums AS (
  SELECT product_id, sum(rp) AS sp, count(rp) AS np, sum(ro) AS so, count(ro) AS no,
         count(*) AS review_count
  FROM rating_good GROUP BY product_id
),
rating_summary AS (
  SELECT product_id,
         CAST({_round_div("sp", "np", 2, scale=10)} AS DECIMAL(5,2)) AS avg_rating_product,
         CAST({_round_div("so", "no", 2, scale=10)} AS DECIMAL(5,2)) AS avg_rating_overall,
         review_count
  FROM rating_sums
),
product_base AS (
  SELECT p.*, CAST(COALESCE(p.standard_cost, 0) AS DECIMAL(19,4)) AS sc,
         CAST(COALESCE(p.list_price, 0) AS DECIMAL(19,4)) AS lp,
         nullif(trim(p.size), '') AS tsize, upper(trim(p.size_unit_measure_code)) AS su,
         upper(trim(p.weight_unit_measure_code)) AS wu
  FROM product p
),
stg_product AS (
  SELECT p.product_id, p.name AS product_name, p.product_number,
         p.make_flag <> 0 AS make_flag, p.finished_goods_flag <> 0 AS finished_goods_flag,
         COALESCE(nullif(trim(p.color), ''), 'N/A') AS color,
         p.sc AS standard_cost, p.lp AS list_price,
         CASE WHEN p.su = 'IN' AND p.tsize IS NOT NULL THEN
              regexp_replace(regexp_replace(CAST(CAST(ROUND(CAST(p.tsize AS DECIMAL(30,10)) * 2.54, 2)
                                                 AS DECIMAL(20,2)) AS VARCHAR), '0+$', ''), '\\.$', '')
              ELSE COALESCE(p.tsize, 'N/A') END AS size,
         CASE WHEN p.su = 'IN' THEN 'CM' WHEN p.su IS NULL OR p.su = '' THEN 'N/A' ELSE p.su END
           AS size_unit,
         CAST(CASE WHEN p.wu = 'LB' THEN ROUND(CAST(COALESCE(p.weight, 0) AS DECIMAL(12,4)) * 0.453592, 4)
                   ELSE COALESCE(p.weight, 0) END AS DECIMAL(12,4)) AS weight_kg,
         CASE WHEN nullif(trim(p.weight_unit_measure_code), '') IS NULL THEN 'N/A' ELSE 'KG' END
           AS weight_unit,
         CASE upper(trim(p.product_line)) WHEN 'R' THEN 'Road' WHEN 'M' THEN 'Mountain'
              WHEN 'T' THEN 'Touring' WHEN 'S' THEN 'Standard' ELSE 'N/A' END AS product_line,
         CASE upper(trim(p.class)) WHEN 'L' THEN 'Low' WHEN 'M' THEN 'Medium'
              WHEN 'H' THEN 'High' ELSE 'N/A' END AS class,
         CASE upper(trim(p.style)) WHEN 'W' THEN 'Women' WHEN 'M' THEN 'Men'
              WHEN 'U' THEN 'Universal' ELSE 'N/A' END AS style,
         CASE WHEN s.product_subcategory_id IS NULL THEN 'N/A' ELSE s.name END AS subcategory_name,
         CASE WHEN c.product_category_id IS NULL THEN 'N/A' ELSE c.name END AS category_name,
         CAST(p.sell_start_date AS DATE) AS sell_start_date,
         CAST(p.sell_end_date AS DATE) AS sell_end_date,
         CAST(p.discontinued_date AS DATE) AS discontinued_date,
         CAST(ROUND(p.lp - p.sc, 2) AS DECIMAL(20,2)) AS profit,
         CAST(CASE WHEN p.lp > 0 THEN {_MARGIN} ELSE 0 END AS DECIMAL(10,2)) AS margin,
         CASE WHEN p.sell_end_date IS NULL AND p.discontinued_date IS NULL THEN 'ACTIVE'
              ELSE 'INACTIVE' END AS active,
         CAST(CASE WHEN p.lp = 0 THEN 0 ELSE
              (year(COALESCE(CAST(p.sell_end_date AS DATE), CAST(current_date AS DATE)))
               - year(CAST(p.sell_start_date AS DATE))) * 12
              + month(COALESCE(CAST(p.sell_end_date AS DATE), CAST(current_date AS DATE)))
              - month(CAST(p.sell_start_date AS DATE)) END AS INTEGER) AS sold_for,
         CASE WHEN p.lp = 0 THEN 'N/A' WHEN p.lp < 100 THEN 'LOW' WHEN p.lp < 300 THEN 'MEDIUM'
              WHEN p.lp < 500 THEN 'HIGH' ELSE 'VERY HIGH' END AS discrete_price,
         COALESCE(r.avg_rating_product, CAST(0 AS DECIMAL(5,2))) AS avg_rating_product,
         COALESCE(r.avg_rating_overall, CAST(0 AS DECIMAL(5,2))) AS avg_rating_overall,
         COALESCE(r.review_count, 0) AS review_count
  FROM product_base p
  LEFT JOIN product_subcategory s ON p.product_subcategory_id = s.product_subcategory_id
  LEFT JOIN product_category c ON s.product_category_id = c.product_category_id
  LEFT JOIN rating_summary r ON p.product_id = r.product_id
),
dim_product AS (
  SELECT product_id AS product_key, product_id, product_number, product_name, category_name,
         subcategory_name, product_line, class, style, color, size, size_unit,
         CAST(weight_kg AS DECIMAL(10,4)) AS weight_kg, weight_unit,
         CAST(list_price AS DECIMAL(10,2)) AS list_price,
         CAST(standard_cost AS DECIMAL(10,2)) AS standard_cost,
         CAST(profit AS DECIMAL(10,2)) AS profit, CAST(margin AS DECIMAL(7,2)) AS margin_pct,
         discrete_price, active, sell_start_date, sell_end_date,
         CAST(sold_for AS INTEGER) AS sold_for_months, avg_rating_product, avg_rating_overall,
         CAST(review_count AS INTEGER) AS review_count
  FROM stg_product
)"""

PEOPLE = """
sp_person AS (SELECT * FROM person WHERE upper(rtrim(person_type)) = 'SP'),
stg_salesperson AS (
  SELECT s.business_entity_id AS salesperson_id, s.territory_id,
         CASE WHEN p.business_entity_id IS NULL THEN NULL ELSE trim(
           CASE WHEN COALESCE(trim(p.title), '') <> '' THEN trim(p.title) || ' ' ELSE '' END
           || trim(p.first_name) || ' '
           || CASE WHEN COALESCE(trim(p.middle_name), '') <> '' THEN trim(p.middle_name) || ' ' ELSE '' END
           || trim(p.last_name)
           || CASE WHEN COALESCE(trim(p.suffix), '') <> '' THEN ' ' || trim(p.suffix) ELSE '' END)
         END AS full_name,
         CASE WHEN p.business_entity_id IS NULL THEN NULL ELSE trim(p.first_name) END AS first_name,
         CASE WHEN p.business_entity_id IS NULL THEN NULL ELSE COALESCE(trim(p.middle_name), '') END
           AS middle_name,
         CASE WHEN p.business_entity_id IS NULL THEN NULL ELSE trim(p.last_name) END AS last_name,
         CAST(COALESCE(s.sales_quota, 0) AS DECIMAL(19,4)) AS sales_quota,
         CAST(COALESCE(s.bonus, 0) AS DECIMAL(19,4)) AS bonus,
         CAST(COALESCE(s.commission_pct, 0) AS DECIMAL(10,4)) AS commission_pct,
         CAST(COALESCE(s.sales_ytd, 0) AS DECIMAL(19,4)) AS sales_ytd,
         CAST(COALESCE(s.sales_last_year, 0) AS DECIMAL(19,4)) AS sales_last_year
  FROM sales_person s LEFT JOIN sp_person p ON s.business_entity_id = p.business_entity_id
),
stg_territory AS (
  SELECT t.territory_id, trim(t.name) AS territory_name, t.country_region_code,
         COALESCE(c.country_name, t.country_region_code) AS country_name,
         t."group" AS territory_group,
         CAST(COALESCE(t.sales_ytd, 0) AS DECIMAL(19,4)) AS sales_ytd,
         CAST(COALESCE(t.sales_last_year, 0) AS DECIMAL(19,4)) AS sales_last_year
  FROM sales_territory t LEFT JOIN (
    SELECT upper(rtrim(country_region_code)) AS code, min(trim(name)) AS country_name
    FROM country_region GROUP BY 1) c ON upper(rtrim(t.country_region_code)) = c.code
),
dim_territory AS (
  SELECT territory_id AS territory_key, territory_id, territory_name, country_region_code,
         country_name, territory_group, CAST(sales_ytd AS DECIMAL(18,2)) AS sales_ytd,
         CAST(sales_last_year AS DECIMAL(18,2)) AS sales_last_year
  FROM stg_territory
),
dim_salesperson AS (
  SELECT s.salesperson_id AS salesperson_key, s.salesperson_id, s.full_name, s.first_name,
         s.middle_name, s.last_name, s.territory_id,
         COALESCE(t.territory_name, 'N/A') AS territory_name,
         COALESCE(t.country_name, 'N/A') AS country_name,
         COALESCE(t.territory_group, 'N/A') AS territory_group,
         CAST(s.sales_quota AS DECIMAL(18,2)) AS sales_quota,
         CAST(s.bonus AS DECIMAL(10,2)) AS bonus,
         CAST(s.commission_pct AS DECIMAL(5,4)) AS commission_pct,
         CAST(s.sales_ytd AS DECIMAL(18,2)) AS sales_ytd,
         CAST(s.sales_last_year AS DECIMAL(18,2)) AS sales_last_year
  FROM stg_salesperson s LEFT JOIN stg_territory t ON s.territory_id = t.territory_id
)"""

_WITH_ALL = "WITH " + ",".join([STAGING_LINES, RATES, CALENDAR, FACT, PRODUCTS, PEOPLE]) + "\n"


def _q(body: str) -> str:
    return _WITH_ALL + body


def with_as_of(sql: str, as_of: str) -> str:
    """The same SQL with a fixed as-of date instead of the current date."""
    return sql.replace("CAST(current_date AS DATE)", f"DATE '{as_of}'")


BUILD_STG_SALES_ORDER_SQL = _q("SELECT * FROM stg_sales_order")
BUILD_STG_DATE_SQL = _q("SELECT * FROM stg_date")
BUILD_STG_EXCHANGE_RATE_SQL = _q("SELECT * FROM stg_exchange_rate")
BUILD_DIM_DATE_SQL = _q("SELECT * FROM dim_date")
BUILD_FACT_SALES_SQL = _q("SELECT * FROM fact_sales")
BUILD_STG_PRODUCT_SQL = _q("SELECT * FROM stg_product")
BUILD_DIM_PRODUCT_SQL = _q("SELECT * FROM dim_product")
BUILD_STG_SALESPERSON_SQL = _q("SELECT * FROM stg_salesperson")
BUILD_STG_TERRITORY_SQL = _q("SELECT * FROM stg_territory")
BUILD_DIM_SALESPERSON_SQL = _q("SELECT * FROM dim_salesperson")
BUILD_DIM_TERRITORY_SQL = _q("SELECT * FROM dim_territory")
ORDER_DATE_BOUNDS_SQL = _q(
    "SELECT min(order_date) AS start_date, max(order_date) AS end_date FROM stg_sales_order")

STANDARDIZE_PRODUCT_ATTRIBUTES_SQL = _q("""
SELECT product_id, product_name, product_number, make_flag, finished_goods_flag, color, size,
       size_unit, weight_kg, weight_unit, product_line, class, style, sell_start_date,
       sell_end_date, discontinued_date FROM stg_product""")
PRODUCT_PRICING_SQL = _q("""
SELECT product_id, standard_cost, list_price, profit, margin, active, sold_for, discrete_price
FROM stg_product""")
PRODUCT_HIERARCHY_SQL = _q("SELECT product_id, subcategory_name, category_name FROM stg_product")
RATING_SUMMARY_SQL = _q("""
SELECT product_id, avg_rating_product, avg_rating_overall, review_count
FROM rating_summary""")

LAND_EXCHANGE_RATES_SQL = _q("SELECT date, currency, rate FROM landed_rates")
PUBLISHED_RATES_BY_CURRENCY_SQL = _q("SELECT currency, rate_date, rate, direction FROM published")
DAILY_RATES_BY_CURRENCY_SQL = _q(
    "SELECT currency, date_day, rate, direction, source_date FROM daily_rates")
LATEST_RATE_AT_CUTOFF_SQL = _q("""
SELECT currency, max(rate_date) AS rate_date, arg_max(rate, rate_date) AS rate
FROM published WHERE rate_date <= DATE '2014-06-30' GROUP BY currency""")
MONTHLY_RATE_STATS_SQL = _q(f"""
SELECT currency, CAST(year(rate_date) AS INTEGER) AS year, CAST(month(rate_date) AS INTEGER) AS month,
       count(*) AS published_days, min(rate) AS min_rate, max(rate) AS max_rate,
       CAST({_round_div("sum(rate)", "count(*)", 6)} AS DECIMAL(12,6)) AS mean_rate,
       arg_min(rate, rate_date) AS first_rate, arg_max(rate, rate_date) AS last_rate,
       CAST(arg_max(rate, rate_date) - arg_min(rate, rate_date) AS DECIMAL(11,4)) AS change
FROM published WHERE rate IS NOT NULL GROUP BY 1, 2, 3""")
RATE_GAP_REPORT_SQL = _q("""
SELECT currency, CAST(rate_date + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
       CAST(nxt - rate_date - 1 AS INTEGER) AS days
FROM (SELECT currency, rate_date, lead(rate_date) OVER (PARTITION BY currency ORDER BY rate_date) AS nxt
      FROM published) WHERE nxt - rate_date > 1""")
RATE_DIRECTION_STREAKS_SQL = _q("""
SELECT currency, direction, min(rate_date) AS streak_start, max(rate_date) AS streak_end,
       CAST(count(*) AS INTEGER) AS length
FROM (SELECT *, row_number() OVER (PARTITION BY currency ORDER BY rate_date)
              - row_number() OVER (PARTITION BY currency, direction ORDER BY rate_date) AS grp
      FROM published) GROUP BY currency, direction, grp""")
RATE_REVISION_REPORT_SQL = _q("""
SELECT currency, date AS rate_date, count(*) AS copies, min(rate) AS min_rate, max(rate) AS max_rate,
       count(rate) < count(*) AS has_null
FROM landed_rates GROUP BY 1, 2
HAVING count(DISTINCT rate) > 1 OR (count(rate) < count(*) AND count(rate) > 0)""")
REQUEST_WINDOWS_SQL = """
WITH c AS (SELECT DISTINCT upper(trim(currency)) AS currency FROM rate_response)
SELECT currency, CAST(DATE '2011-01-01' + CAST(i * 365 AS INTEGER) AS DATE) AS window_start,
       CAST(least(DATE '2011-01-01' + CAST(i * 365 + 364 AS INTEGER), DATE '2014-07-01') AS DATE)
         AS window_end
FROM c, range(0, (DATE '2014-07-01' - DATE '2011-01-01') // 365 + 1) r(i)"""

LINE_TOTALS_IN_CURRENCIES_SQL = _q(f"""
, wide AS (
  SELECT date_day,
         max(CASE WHEN currency = 'USD' THEN rate END) AS usd,
         max(CASE WHEN currency = 'EUR' THEN rate END) AS eur,
         max(CASE WHEN currency = 'GBP' THEN rate END) AS gbp,
         max(CASE WHEN currency = 'CHF' THEN rate END) AS chf
  FROM daily_rates GROUP BY date_day
), lines AS (
  SELECT f.sales_fact_key, f.line_total * w.usd AS pln, w.usd, w.eur, w.gbp, w.chf
  FROM fact_sales f LEFT JOIN wide w
    ON CAST(year(w.date_day) * 10000 + month(w.date_day) * 100 + day(w.date_day) AS INTEGER)
       = f.order_date_key
)
SELECT sales_fact_key, 'PLN' AS currency,
       CAST(CASE WHEN usd IS NULL OR usd = 0 THEN NULL ELSE ROUND(pln, 4) END AS DECIMAL(18,4)) AS amount
FROM lines
UNION ALL SELECT sales_fact_key, 'EUR', CAST(CASE WHEN usd IS NULL OR usd = 0 THEN NULL
  ELSE {_round_div("pln", "eur", 4, scale=8)} END AS DECIMAL(18,4)) FROM lines
UNION ALL SELECT sales_fact_key, 'GBP', CAST(CASE WHEN usd IS NULL OR usd = 0 THEN NULL
  ELSE {_round_div("pln", "gbp", 4, scale=8)} END AS DECIMAL(18,4)) FROM lines
UNION ALL SELECT sales_fact_key, 'CHF', CAST(CASE WHEN usd IS NULL OR usd = 0 THEN NULL
  ELSE {_round_div("pln", "chf", 4, scale=8)} END AS DECIMAL(18,4)) FROM lines""").replace(
    "\n, wide AS", ", wide AS", 1)

_YEAR = "CAST(order_date_key // 10000 AS INTEGER)"
_MONTH = "CAST((order_date_key // 100) % 100 AS INTEGER)"

RUNNING_TOTAL_BY_TERRITORY_SQL = _q("""
SELECT territory_key, order_day, day_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY territory_key ORDER BY order_day) AS DECIMAL(38,4))
         AS running_revenue
FROM (SELECT territory_key, CAST(strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS order_day,
             CAST(sum(line_total) AS DECIMAL(38,4)) AS day_revenue
      FROM fact_sales GROUP BY 1, 2)""")
MOVING_AVERAGE_DAILY_SALES_SQL = _q("""
SELECT date_day, revenue,
       CAST(avg(revenue) OVER (ORDER BY date_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE)
         AS avg_7d
FROM (SELECT d.date_day, CAST(COALESCE(sum(f.line_total), 0) AS DECIMAL(38,4)) AS revenue
      FROM stg_date d LEFT JOIN fact_sales f ON f.order_date_key =
        CAST(year(d.date_day) * 10000 + month(d.date_day) * 100 + day(d.date_day) AS INTEGER)
      GROUP BY d.date_day)""")
SALES_BY_ISO_WEEK_SQL = _q("""
SELECT d.year, d.week_of_year, min(d.full_date) AS first_day, max(d.full_date) AS last_day,
       count(*) AS lines, CAST(sum(f.line_total) AS DECIMAL(38,4)) AS revenue_usd
FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY 1, 2""")
WEEKEND_WEEKDAY_SALES_SQL = _q("""
SELECT year, is_weekend, count(*) AS days, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(rev) AS DECIMAL(38,4)) AS revenue_usd,
       CAST(sum(rev) AS DOUBLE) / count(*) AS revenue_per_day
FROM (SELECT d.year, d.is_weekend, d.date_key, count(DISTINCT f.sales_order_id) AS orders,
             COALESCE(sum(f.line_total), 0) AS rev
      FROM dim_date d LEFT JOIN fact_sales f ON f.order_date_key = d.date_key GROUP BY 1, 2, 3)
GROUP BY 1, 2""")
SALES_BY_MONTH_SQL = _q(f"""
SELECT {_YEAR} AS year, {_MONTH} AS month, count(DISTINCT sales_order_id) AS orders,
       count(*) AS lines, CAST(sum(order_qty) AS BIGINT) AS units,
       CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue_usd,
       CAST(sum(line_total_pln) AS DECIMAL(38,4)) AS revenue_pln
FROM fact_sales GROUP BY 1, 2""")
SALES_BY_TERRITORY_YEAR_SQL = _q(f"""
SELECT f.territory_key, {_YEAR} AS year, COALESCE(t.territory_name, 'N/A') AS territory_name,
       COALESCE(t.territory_group, 'N/A') AS territory_group,
       count(DISTINCT f.sales_order_id) AS orders,
       CAST(sum(f.line_total) AS DECIMAL(38,4)) AS revenue_usd,
       CAST(sum(f.line_total_pln) AS DECIMAL(38,4)) AS revenue_pln
FROM fact_sales f LEFT JOIN dim_territory t ON f.territory_key = t.territory_key
GROUP BY 1, 2, 3, 4""")
SALES_BY_CATEGORY_YEAR_SQL = _q(f"""
SELECT COALESCE(p.category_name, 'N/A') AS category_name,
       COALESCE(p.subcategory_name, 'N/A') AS subcategory_name, {_YEAR} AS year,
       CAST(sum(f.order_qty) AS BIGINT) AS units, count(*) AS lines,
       CAST(sum(f.line_total) AS DECIMAL(38,4)) AS revenue_usd
FROM fact_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1, 2, 3""")
TOP_PRODUCTS_BY_REVENUE_SQL = _q(f"""
SELECT year, rank, product_key, product_name, revenue_usd, units FROM (
  SELECT g.*, p.product_name, CAST(row_number() OVER (PARTITION BY year
           ORDER BY revenue_usd DESC, g.product_key) AS INTEGER) AS rank
  FROM (SELECT {_YEAR} AS year, product_key, CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue_usd,
               CAST(sum(order_qty) AS BIGINT) AS units FROM fact_sales GROUP BY 1, 2) g
  LEFT JOIN dim_product p ON g.product_key = p.product_key)
WHERE rank <= 10""")
TOP_SALESPEOPLE_BY_TERRITORY_SQL = _q("""
SELECT territory_key, rank, salesperson_key, revenue_usd, orders FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY territory_key
           ORDER BY revenue_usd DESC, salesperson_key) AS INTEGER) AS rank
  FROM (SELECT territory_key, salesperson_key, CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue_usd,
               count(DISTINCT sales_order_id) AS orders
        FROM fact_sales WHERE salesperson_key <> -1 GROUP BY 1, 2))
WHERE rank <= 3""")
_ATTAIN = _round_div("g.revenue_usd", "s.sales_quota", 2, scale_by=100)
SALESPERSON_QUOTA_ATTAINMENT_SQL = _q(f"""
SELECT g.salesperson_key, g.year, s.full_name, s.sales_quota, g.revenue_usd,
       CAST(CASE WHEN s.sales_quota IS NULL OR s.sales_quota = 0 THEN NULL ELSE {_ATTAIN} END
            AS DECIMAL(20,2)) AS attainment_pct
FROM (SELECT salesperson_key, {_YEAR} AS year, CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue_usd
      FROM fact_sales WHERE salesperson_key <> -1 GROUP BY 1, 2) g
LEFT JOIN dim_salesperson s ON g.salesperson_key = s.salesperson_key""")
SALESPERSON_COMMISSION_SQL = _q(f"""
SELECT g.salesperson_key, g.year, g.revenue_usd,
       CAST(COALESCE(s.commission_pct, 0) AS DECIMAL(5,4)) AS commission_pct,
       CAST(ROUND(CAST(g.revenue_usd AS DECIMAL(28,4)) * COALESCE(s.commission_pct, 0), 2)
            AS DECIMAL(38,2)) AS commission
FROM (SELECT salesperson_key, {_YEAR} AS year, CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue_usd
      FROM fact_sales WHERE salesperson_key <> -1 GROUP BY 1, 2) g
LEFT JOIN dim_salesperson s ON g.salesperson_key = s.salesperson_key""")
ONLINE_RESELLER_SHARE_BY_MONTH_SQL = _q(f"""
SELECT year, month, online_revenue, reseller_revenue,
       CASE WHEN online_revenue + reseller_revenue = 0 THEN NULL
            ELSE CAST(online_revenue AS DOUBLE) / CAST(online_revenue + reseller_revenue AS DOUBLE)
       END AS online_share
FROM (SELECT {_YEAR} AS year, {_MONTH} AS month,
             CAST(COALESCE(sum(CASE WHEN online_order_flag THEN line_total END), 0) AS DECIMAL(38,4))
               AS online_revenue,
             CAST(COALESCE(sum(CASE WHEN NOT online_order_flag THEN line_total END), 0) AS DECIMAL(38,4))
               AS reseller_revenue
      FROM fact_sales GROUP BY 1, 2)""")
_GROWTH = _round_div("revenue_usd - prior_revenue_usd", "prior_revenue_usd", 2, scale_by=100)
YEAR_OVER_YEAR_TERRITORY_GROWTH_SQL = _q(f"""
SELECT territory_key, year, revenue_usd, prior_revenue_usd,
       CAST(CASE WHEN prior_revenue_usd IS NULL OR prior_revenue_usd = 0 THEN NULL ELSE {_GROWTH} END
            AS DECIMAL(38,2)) AS growth_pct
FROM (SELECT a.territory_key, a.year, a.revenue_usd, b.revenue_usd AS prior_revenue_usd
      FROM (SELECT territory_key, {_YEAR} AS year, CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue_usd
            FROM fact_sales GROUP BY 1, 2) a
      LEFT JOIN (SELECT territory_key, {_YEAR} AS year, CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue_usd
                 FROM fact_sales GROUP BY 1, 2) b
        ON a.territory_key IS NOT DISTINCT FROM b.territory_key AND b.year = a.year - 1)""")
ABC_PRODUCT_CLASSES_SQL = _q("""
SELECT product_key, revenue_usd, rank,
       CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN (cum - revenue_usd) * 10 < total * 8 THEN 'A'
            WHEN (cum - revenue_usd) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, CAST(row_number() OVER (ORDER BY revenue_usd DESC, product_key) AS INTEGER) AS rank,
             sum(revenue_usd) OVER (ORDER BY revenue_usd DESC, product_key
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(revenue_usd) OVER () AS total
      FROM (SELECT product_key, CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue_usd
            FROM fact_sales GROUP BY 1))""")
SALES_OUTSIDE_SELL_PERIOD_SQL = _q("""
SELECT * FROM (
  SELECT f.sales_fact_key, f.product_key,
         CAST(strptime(CAST(f.order_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS order_date,
         p.sell_start_date, p.sell_end_date,
         CASE WHEN CAST(strptime(CAST(f.order_date_key AS VARCHAR), '%Y%m%d') AS DATE) < p.sell_start_date
                THEN 'before_start'
              WHEN p.sell_end_date IS NOT NULL
                   AND CAST(strptime(CAST(f.order_date_key AS VARCHAR), '%Y%m%d') AS DATE) > p.sell_end_date
                THEN 'after_end' END AS reason
  FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key)
WHERE reason IS NOT NULL""")
RATING_VS_SALES_BY_CATEGORY_SQL = _q("""
SELECT s.category_name, s.products, s.rated_products, s.avg_product_rating, s.reviews,
       CAST(COALESCE(r.rev, 0) AS DECIMAL(38,4)) AS revenue_usd
FROM (SELECT category_name, count(*) AS products, count(*) FILTER (WHERE review_count > 0) AS rated_products,
             avg(CASE WHEN review_count > 0 THEN CAST(avg_rating_product AS DOUBLE) END) AS avg_product_rating,
             CAST(COALESCE(sum(review_count), 0) AS BIGINT) AS reviews
      FROM dim_product GROUP BY 1) s
LEFT JOIN (SELECT p.category_name, sum(f.line_total) AS rev FROM fact_sales f
           JOIN dim_product p ON f.product_key = p.product_key GROUP BY 1) r
  ON s.category_name IS NOT DISTINCT FROM r.category_name""")
PRODUCT_MARGIN_DISTRIBUTION_SQL = _q(f"""
SELECT category_name, discrete_price, count(*) AS products,
       count(*) FILTER (WHERE active = 'ACTIVE') AS active_products,
       CAST({_round_div("sum(margin_pct)", "count(margin_pct)", 2)} AS DECIMAL(10,2)) AS avg_margin_pct,
       min(margin_pct) AS min_margin_pct, max(margin_pct) AS max_margin_pct
FROM dim_product GROUP BY 1, 2""")
CUSTOMER_ORDER_SUMMARY_SQL = _q("""
SELECT customer_id, count(DISTINCT sales_order_id) AS orders,
       count(DISTINCT CASE WHEN online_order_flag THEN sales_order_id END) AS online_orders,
       count(*) AS lines, CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue_usd,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM stg_sales_order GROUP BY 1""")
CUSTOMER_COHORT_RETENTION_SQL = _q("""
, act AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) AS m FROM stg_sales_order),
coh AS (SELECT customer_id, min(m) AS c FROM act GROUP BY 1),
sizes AS (SELECT c, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT CAST((a.c - 1) // 12 AS INTEGER) AS cohort_year, CAST((a.c - 1) % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(a.months_since AS INTEGER) AS months_since, s.cohort_size, a.active_customers
FROM (SELECT coh.c, act.m - coh.c AS months_since, count(*) AS active_customers
      FROM act JOIN coh USING (customer_id) GROUP BY 1, 2) a JOIN sizes s USING (c)""").replace(
    "\n, act AS", ", act AS", 1)
RFM_CUSTOMER_SCORES_SQL = _q("""
, per AS (
  SELECT customer_id, CAST(DATE '2014-07-01' - max(order_date) AS INTEGER) AS recency_days,
         count(DISTINCT sales_order_id) AS frequency, CAST(sum(line_total) AS DECIMAL(38,4)) AS monetary
  FROM stg_sales_order GROUP BY 1),
n AS (SELECT count(*) AS n FROM per)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM per, n""").replace("\n, per AS", ", per AS", 1)
ORDER_TOTAL_RECONCILIATION_SQL = _q("""
SELECT sales_order_id, sub_total, lines_total, CAST(sub_total - lines_total AS DECIMAL(38,4)) AS difference
FROM (SELECT sales_order_id, CAST(max(sub_total) AS DECIMAL(19,4)) AS sub_total,
             CAST(sum(line_total) AS DECIMAL(38,4)) AS lines_total FROM stg_sales_order GROUP BY 1)
WHERE abs(sub_total - lines_total) > 0.01""")
BELOW_COST_LINES_SQL = _q("""
SELECT * FROM (
  SELECT l.sales_order_detail_id, l.product_id,
         CAST(l.unit_price * CAST(1 - l.unit_price_discount AS DECIMAL(9,4)) AS DECIMAL(38,8)) AS net_unit_price,
         p.standard_cost,
         CAST(CAST(p.standard_cost - l.unit_price * CAST(1 - l.unit_price_discount AS DECIMAL(9,4))
                   AS DECIMAL(27,8)) * l.order_qty AS DECIMAL(38,8)) AS loss
  FROM stg_sales_order l JOIN stg_product p ON l.product_id = p.product_id)
WHERE net_unit_price < standard_cost""")
DISCOUNT_IMPACT_BY_CATEGORY_SQL = _q("""
SELECT category_name, year, gross_revenue, net_revenue,
       CAST(gross_revenue - net_revenue AS DECIMAL(38,4)) AS discount_amount, discounted_lines
FROM (SELECT COALESCE(p.category_name, 'N/A') AS category_name, CAST(year(l.order_date) AS INTEGER) AS year,
             CAST(sum(CAST(l.order_qty AS DECIMAL(10,0)) * l.unit_price) AS DECIMAL(38,4)) AS gross_revenue,
             CAST(sum(l.line_total) AS DECIMAL(38,4)) AS net_revenue,
             count(*) FILTER (WHERE l.unit_price_discount > 0) AS discounted_lines
      FROM stg_sales_order l LEFT JOIN stg_product p ON l.product_id = p.product_id GROUP BY 1, 2)""")
BASKET_PRODUCT_PAIRS_SQL = _q("""
, b AS (SELECT DISTINCT sales_order_id, product_id FROM stg_sales_order),
n AS (SELECT count(DISTINCT sales_order_id) AS n FROM b),
c AS (SELECT product_id, count(*) AS k FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together
      FROM b x JOIN b y ON x.sales_order_id = y.sales_order_id AND x.product_id < y.product_id
      GROUP BY 1, 2)
SELECT p.product_a, p.product_b, p.together, CAST(p.together AS DOUBLE) / n.n AS support,
       CAST(p.together AS DOUBLE) / ca.k AS confidence_ab, CAST(p.together AS DOUBLE) / cb.k AS confidence_ba
FROM p, n, c ca, c cb
WHERE ca.product_id = p.product_a AND cb.product_id = p.product_b
  AND CAST(p.together AS DOUBLE) / n.n >= 0.001""").replace("\n, b AS", ", b AS", 1)
SHIPPING_LEAD_TIMES_SQL = """
SELECT territory_id, CAST(year(CAST(order_date AS DATE)) AS INTEGER) AS year, count(*) AS shipped_orders,
       count(*) FILTER (WHERE ship_date IS NULL) AS missing_ship_date,
       avg(CAST(CAST(ship_date AS DATE) - CAST(order_date AS DATE) AS DOUBLE)) AS avg_days,
       CAST(max(CAST(ship_date AS DATE) - CAST(order_date AS DATE)) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE CAST(ship_date AS DATE) > CAST(due_date AS DATE)) AS late_orders
FROM sales_order_header WHERE status = 5 GROUP BY 1, 2"""
LATE_SHIPMENTS_SQL = """
SELECT sales_order_id, CAST(order_date AS DATE) AS order_date, CAST(due_date AS DATE) AS due_date,
       CAST(ship_date AS DATE) AS ship_date,
       CAST(CAST(ship_date AS DATE) - CAST(due_date AS DATE) AS INTEGER) AS days_late
FROM sales_order_header
WHERE status = 5 AND ship_date IS NOT NULL AND CAST(ship_date AS DATE) > CAST(due_date AS DATE)"""
LATE_ARRIVING_CHANGES_SQL = """
SELECT 'sales_order_header' AS table_name, sales_order_id AS row_key, sales_order_id, modified_date
FROM sales_order_header WHERE modified_date > TIMESTAMP '2014-07-01 00:00:00'
UNION ALL
SELECT 'sales_order_detail', sales_order_detail_id, sales_order_id, modified_date
FROM sales_order_detail WHERE modified_date > TIMESTAMP '2014-07-01 00:00:00'"""
DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS n FROM {t} "
    f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in [("product", "product_id"), ("product_subcategory", "product_subcategory_id"),
                 ("product_category", "product_category_id"), ("person", "business_entity_id"),
                 ("sales_person", "business_entity_id"), ("sales_territory", "territory_id"),
                 ("country_region", "country_region_code"), ("sales_order_header", "sales_order_id"),
                 ("sales_order_detail", "sales_order_detail_id"), ("rate_response", "request_id")])
INVALID_CODE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM product "
    f"WHERE {c} IS NOT NULL AND upper(trim({c})) NOT IN ({', '.join(repr(v) for v in vals)}) "
    f"GROUP BY {c}"
    for c, vals in [("product_line", "RMTS"), ("class", "LMH"), ("style", "WMU"),
                    ("size_unit_measure_code", ("IN", "CM")),
                    ("weight_unit_measure_code", ("LB", "G"))])
DUPLICATE_RATING_ROWS_SQL = """
SELECT productid, rating_product, rating_overall, rating_date, source_file, count(*) AS copies
FROM product_rating GROUP BY ALL HAVING count(*) > 1"""
QUARANTINE_BAD_RATINGS_SQL = f"""
WITH r AS (SELECT *, trim(productid) AS pid, nullif(trim(rating_product), '') AS rp,
                  nullif(trim(rating_overall), '') AS ro FROM product_rating)
SELECT productid, rating_product, rating_overall, rating_date, source_file, 'bad_product_id' AS reason
FROM r WHERE pid IS NOT NULL AND pid <> '' AND NOT regexp_full_match(pid, '{_INT_TEXT}')
UNION ALL
SELECT productid, rating_product, rating_overall, rating_date, source_file, 'bad_rating'
FROM r WHERE (rp IS NOT NULL AND NOT regexp_full_match(rp, '{_DEC_TEXT}'))
          OR (ro IS NOT NULL AND NOT regexp_full_match(ro, '{_DEC_TEXT}'))"""
QUARANTINE_ORDER_LINES_SQL = """
SELECT DISTINCT sales_order_detail_id, reason FROM (
  SELECT sales_order_detail_id, 'no_order' AS reason FROM sales_order_detail d
  WHERE NOT EXISTS (SELECT 1 FROM sales_order_header h WHERE h.sales_order_id = d.sales_order_id)
  UNION ALL SELECT sales_order_detail_id, 'no_product' FROM sales_order_detail d
  WHERE NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = d.product_id)
  UNION ALL SELECT sales_order_detail_id, 'null_qty' FROM sales_order_detail WHERE order_qty IS NULL
  UNION ALL SELECT sales_order_detail_id, 'bad_qty' FROM sales_order_detail WHERE order_qty <= 0
  UNION ALL SELECT sales_order_detail_id, 'null_price' FROM sales_order_detail WHERE unit_price IS NULL
  UNION ALL SELECT sales_order_detail_id, 'bad_discount' FROM sales_order_detail
  WHERE unit_price_discount < 0 OR unit_price_discount > 1)"""
ORPHAN_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, "
    f"count(*) AS orphan_rows, count(DISTINCT {ck}) AS orphan_keys FROM {c} x "
    f"WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE {pk} = {ck})"
    for c, cc, p, ck, pk in [
        ("sales_order_detail", "sales_order_id", "sales_order_header", "x.sales_order_id", "y.sales_order_id"),
        ("sales_order_detail", "product_id", "product", "x.product_id", "y.product_id"),
        ("sales_order_header", "sales_person_id", "sales_person", "x.sales_person_id", "y.business_entity_id"),
        ("sales_order_header", "territory_id", "sales_territory", "x.territory_id", "y.territory_id"),
        ("sales_person", "territory_id", "sales_territory", "x.territory_id", "y.territory_id"),
        ("sales_person", "business_entity_id", "person", "x.business_entity_id", "y.business_entity_id"),
        ("product", "product_subcategory_id", "product_subcategory", "x.product_subcategory_id",
         "y.product_subcategory_id"),
        ("product_subcategory", "product_category_id", "product_category", "x.product_category_id",
         "y.product_category_id"),
        ("sales_territory", "country_region_code", "country_region",
         "upper(rtrim(x.country_region_code))", "upper(rtrim(y.country_region_code))")])

_SOURCE_TABLES = ["product", "product_subcategory", "product_category", "sales_person",
                  "sales_territory", "sales_order_header", "sales_order_detail", "person",
                  "country_region"]
_ALL_INPUTS = _SOURCE_TABLES + ["product_rating", "rate_response"]

LAND_SOURCE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in _SOURCE_TABLES)
LAND_PRODUCT_RATINGS_SQL = f"""
SELECT productid, rating_product, rating_overall, rating_date, source_file FROM product_rating
WHERE regexp_full_match(source_file, '{_RATING_FILES}')"""
NULL_COUNT_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, column_name, null_count, (SELECT count(*) FROM {t}) AS row_count "
    f"FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {t}) ON COLUMNS(*) "
    f"INTO NAME column_name VALUE null_count)" for t in _ALL_INPUTS)


def _snake(col: str) -> str:
    s = f"regexp_replace({col}, '[ \\-]', '_', 'g')"
    s = f"regexp_replace({s}, '([a-z0-9])([A-Z])', '\\1_\\2', 'g')"
    s = f"regexp_replace({s}, '([A-Z])([A-Z][a-z])', '\\1_\\2', 'g')"
    return f"lower({s})"


SNAKE_CASE_NAMES_SQL = " UNION ALL ".join(
    f"SELECT {_snake(repr(t))} AS table_name, column_name AS source_name, "
    f"{_snake('column_name')} AS snake_name "
    f"FROM (SELECT unnest(map_keys(m)) AS column_name FROM (SELECT "
    f"(SELECT map(list(column_name), list(column_name)) FROM (DESCRIBE {t})) AS m))"
    for t in _ALL_INPUTS)

_MODELS = ["stg_product", "stg_salesperson", "stg_territory", "stg_sales_order", "stg_date",
           "stg_exchange_rate", "dim_product", "dim_salesperson", "dim_territory", "dim_date",
           "fact_sales"]
BUILD_STAR_SCHEMA_SQL = _q(" UNION ALL ".join(
    f"SELECT '{m}' AS model, '{'staging' if m.startswith('stg_') else 'main'}' AS layer, "
    f"count(*) AS row_count FROM {m}" for m in _MODELS))


def _check_sql() -> str:
    parts = []
    for c in declared_checks():
        head = f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, '{c.kind}' AS \"check\", "
        if c.kind == "not_null":
            body = f"count(*) FILTER (WHERE {c.column} IS NULL) AS failures FROM {c.model}"
        elif c.kind == "unique":
            body = (f"count(*) AS failures FROM (SELECT {c.column} FROM {c.model} "
                    f"WHERE {c.column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)")
        elif c.kind == "accepted_values":
            vals = ", ".join(repr(v) for v in c.values)
            body = (f"count(DISTINCT {c.column}) AS failures FROM {c.model} "
                    f"WHERE {c.column} IS NOT NULL AND {c.column} NOT IN ({vals})")
        else:
            body = (f"count(*) AS failures FROM {c.model} x WHERE x.{c.column} IS NOT NULL AND "
                    f"NOT EXISTS (SELECT 1 FROM {c.parent} y WHERE y.{c.parent_column} = x.{c.column})")
        parts.append(f"SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status "
                     f"FROM ({head}{body})")
    return _q(" UNION ALL ".join(parts))


RUN_DATA_TESTS_SQL = _check_sql()
FULL_REFRESH_SQL = RUN_DATA_TESTS_SQL
REBUILD_AFTER_STOP_SQL = RUN_DATA_TESTS_SQL

STREAMING_DAILY_TERRITORY_REVENUE_SQL = _q("""
SELECT territory_id, order_date AS order_day, count(*) AS lines,
       CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue_usd
FROM stg_sales_order GROUP BY 1, 2""")
# Rates known at first, then all of them.
_FACT_BEFORE = BUILD_FACT_SALES_SQL.replace("WITH ", """WITH rate_response AS (
  SELECT * FROM main.rate_response WHERE fetched_at <= TIMESTAMP '2014-07-03 00:00:00'), """, 1)
RESTATE_FACT_FOR_REVISED_RATES_SQL = f"""
SELECT sales_fact_key, o.order_date_key, o.usd_pln_rate AS old_usd_pln_rate, n.usd_pln_rate AS new_usd_pln_rate,
       o.rate_change_direction AS old_rate_change_direction, n.rate_change_direction AS new_rate_change_direction,
       o.line_total_pln AS old_line_total_pln, n.line_total_pln AS new_line_total_pln,
       CAST(n.line_total_pln - o.line_total_pln AS DECIMAL(19,4)) AS change_pln
FROM ({_FACT_BEFORE}) o JOIN ({BUILD_FACT_SALES_SQL}) n USING (sales_fact_key)
WHERE (o.usd_pln_rate, o.rate_change_direction, o.line_total_pln)
      IS DISTINCT FROM (n.usd_pln_rate, n.rate_change_direction, n.line_total_pln)"""
RECONCILE_FACT_SALES_SQL = _WITH_ALL + f"""
, fact AS (
  {BUILD_FACT_SALES_SQL.replace("WITH ", """WITH
  sales_order_header AS (SELECT * FROM main.sales_order_header WHERE modified_date <= TIMESTAMP '2014-07-01'),
  sales_order_detail AS (SELECT * FROM main.sales_order_detail WHERE modified_date <= TIMESTAMP '2014-07-01'), """, 1)}
),
source AS (
  SELECT d.sales_order_detail_id AS line, COALESCE(strftime(h.order_date, '%Y-%m'), 'N/A') AS order_month,
         h.sales_order_id IS NULL AS lost, COALESCE(h.status = 5, false) AS shipped, l.line_total
  FROM sales_order_detail d LEFT JOIN sales_order_header h USING (sales_order_id)
  LEFT JOIN stg_sales_order l ON l.sales_order_detail_id = d.sales_order_detail_id
),
entries AS (
  SELECT order_month, 1 AS source_lines, lost::INT AS no_order_lines, (NOT lost AND NOT shipped)::INT AS unshipped_lines,
         (shipped AND line NOT IN (SELECT sales_fact_key FROM fact))::INT AS missing_lines, 0 AS surplus_rows,
         COALESCE(line_total, 0) AS source_usd, 0 AS fact_usd FROM source
  UNION ALL
  SELECT (order_date_key // 10000) || '-' || lpad((order_date_key // 100 % 100)::VARCHAR, 2, '0'), 0, 0, 0, 0,
         (sales_fact_key NOT IN (SELECT line FROM source WHERE shipped))::INT, 0, line_total FROM fact
)
SELECT order_month, {", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in (
    "source_lines", "no_order_lines", "unshipped_lines", "missing_lines", "surplus_rows"))},
       CAST(sum(source_usd) AS DECIMAL(38,4)) AS source_usd, CAST(sum(fact_usd) AS DECIMAL(38,4)) AS fact_usd,
       CASE WHEN sum(missing_lines) = 0 AND sum(surplus_rows) = 0 AND sum(source_usd) = sum(fact_usd)
            THEN 'pass' ELSE 'fail' END AS status
FROM entries GROUP BY order_month"""

BUILD_FACT_ORDERS_SQL = _q("""
SELECT h.sales_order_id, h.sales_order_number,
       """ + ", ".join(f"CAST(strftime(h.{c}_date, '%Y%m%d') AS INTEGER) AS {c}_date_key" for c in (
           "order", "due", "ship")) + """,
       h.customer_id, COALESCE(h.sales_person_id, -1) AS salesperson_key, h.territory_id AS territory_key,
       h.online_order_flag <> 0 AS online_order_flag, COALESCE(l.lines, 0) AS lines, COALESCE(l.units, 0) AS units,
       CAST(COALESCE(l.line_total, 0) AS DECIMAL(38,4)) AS line_total,
       """ + ", ".join(f"CAST(COALESCE(h.{c}, 0) AS DECIMAL(18,4)) AS {c}" for c in (
           "sub_total", "tax_amt", "freight", "total_due")) + """,
       CAST(r.rate AS DECIMAL(10,4)) AS usd_pln_rate,
       CAST(COALESCE(ROUND(CAST(COALESCE(h.total_due, 0) AS DECIMAL(18,4)) * CAST(r.rate AS DECIMAL(10,4)), 4), 0)
            AS DECIMAL(18,4)) AS total_due_pln
FROM sales_order_header h LEFT JOIN (
  SELECT sales_order_id, count(*) AS lines, CAST(sum(order_qty) AS BIGINT) AS units, sum(line_total) AS line_total
  FROM stg_sales_order GROUP BY 1) l USING (sales_order_id)
ASOF LEFT JOIN usd_published r ON CAST(h.order_date AS DATE) >= r.rate_date
WHERE h.status = 5""")

BUILD_SALES_CUBE_SQL = _q("""
, flat AS (
  SELECT f.*, d.full_date, COALESCE(p.category_name, 'N/A') AS category, COALESCE(p.subcategory_name, 'N/A') AS subcategory,
         COALESCE(t.territory_group, 'N/A') AS area, COALESCE(t.territory_name, 'N/A') AS territory
  FROM fact_sales f JOIN dim_date d ON f.order_date_key = d.date_key
  LEFT JOIN dim_product p USING (product_key) LEFT JOIN dim_territory t USING (territory_key)
)
""" + " UNION ALL ".join(f"""
SELECT {period} AS period, '{pl}' AS product_level, {cat} AS category_name, {sub} AS subcategory_name,
       '{tl}' AS territory_level, {area} AS territory_group, {terr} AS territory_name,
       count(DISTINCT sales_order_id) AS orders, count(*) AS lines, CAST(sum(order_qty) AS BIGINT) AS units,
       CAST(sum(line_total) AS DECIMAL(38,4)) AS revenue_usd, CAST(sum(line_total_pln) AS DECIMAL(38,4)) AS revenue_pln
FROM flat GROUP BY 1, 2, 3, 4, 5, 6, 7"""
    for period in ("'ALL'", "CAST(year(full_date) AS VARCHAR)", "'Q' || quarter(full_date) || ' ' || year(full_date)",
                   "strftime(full_date, '%Y-%m')")
    for pl, cat, sub in (("all", "'ALL'", "'ALL'"), ("category", "category", "'ALL'"),
                         ("subcategory", "category", "subcategory"))
    for tl, area, terr in (("all", "'ALL'", "'ALL'"), ("group", "area", "'ALL'"), ("territory", "area", "territory"))))

GROSS_PROFIT_BY_CATEGORY_MONTH_SQL = _q(f"""
, cost_starts AS (
  SELECT product_id, CAST(start_date AS DATE) AS day,
         max(struct_pack(changed := modified_date, cost := standard_cost,
                         last := COALESCE(CAST(end_date AS DATE), DATE '9999-12-31'))) AS r
  FROM product_cost_history GROUP BY 1, 2
),
costed AS (
  SELECT l.order_date, l.line_total, l.order_qty, COALESCE(p.category_name, 'N/A') AS category_name,
         CASE WHEN c.r.last >= l.order_date THEN c.r.cost END AS cost
  FROM stg_sales_order l ASOF LEFT JOIN cost_starts c ON l.product_id = c.product_id AND l.order_date >= c.day
  LEFT JOIN stg_product p ON l.product_id = p.product_id
),
sums AS (
  SELECT category_name, CAST(date_trunc('month', order_date) AS DATE) AS month,
         CAST(COALESCE(sum(line_total) FILTER (cost IS NOT NULL), 0) AS DECIMAL(38,4)) AS revenue_usd,
         CAST(COALESCE(sum(order_qty * cost) FILTER (cost IS NOT NULL), 0) AS DECIMAL(38,4)) AS cost_usd,
         count(*) FILTER (cost IS NULL) AS uncosted_lines,
         CAST(COALESCE(sum(line_total) FILTER (cost IS NULL), 0) AS DECIMAL(38,4)) AS uncosted_revenue_usd
  FROM costed GROUP BY 1, 2
)
SELECT category_name, month, revenue_usd, cost_usd, CAST(revenue_usd - cost_usd AS DECIMAL(38,4)) AS gross_profit_usd,
       CAST({_round_div("revenue_usd - cost_usd", "revenue_usd", 2, scale_by=100)} AS DECIMAL(38,2)) AS margin_pct,
       uncosted_lines, uncosted_revenue_usd
FROM sums""")

_LOADED = ("territory_id", "sales_quota", "bonus", "commission_pct", "sales_ytd", "sales_last_year", "modified_date")
SALESPERSON_CHANGE_FEED_SQL = f"""
WITH times AS (SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS n FROM (SELECT DISTINCT loaded_at FROM sales_person_load)),
loads AS (
  SELECT * FROM sales_person_load JOIN times USING (loaded_at)
  QUALIFY row_number() OVER (PARTITION BY loaded_at, business_entity_id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in (
      "modified_date", "territory_id", "sales_quota", "commission_pct", "bonus", "sales_ytd", "sales_last_year"))}) = 1
),
pairs AS (
  SELECT t.loaded_at, COALESCE(a.business_entity_id, b.business_entity_id) AS business_entity_id,
         a.n AS now, b.n AS before, concat_ws(',', {", ".join(
             f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _LOADED)}) AS changed,
         {", ".join(f"a.{c}" for c in _LOADED)}
  FROM loads a FULL JOIN loads b ON a.business_entity_id = b.business_entity_id AND a.n = b.n + 1
  JOIN times t ON t.n = COALESCE(a.n, b.n + 1)
)
SELECT loaded_at, business_entity_id,
       CASE WHEN before IS NULL THEN 'insert' WHEN now IS NULL THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN now IS NOT NULL AND before IS NOT NULL THEN changed END AS changed_columns, {", ".join(_LOADED)}
FROM pairs WHERE now IS NULL OR before IS NULL OR changed <> ''"""
STREAMING_RATE_UPDATES_SQL = PUBLISHED_RATES_BY_CURRENCY_SQL
STREAMING_FACT_SALES_SQL = BUILD_FACT_SALES_SQL
INCREMENTAL_FACT_MERGE_SQL = BUILD_FACT_SALES_SQL


def _violation_sql() -> str:
    keys = model_keys()
    parts = []
    for c in declared_checks():
        head = f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, '{c.kind}' AS \"check\", "
        if c.kind == "not_null":
            body = (f"CAST({keys[c.model]} AS VARCHAR) AS value, count(*) AS rows FROM {c.model} "
                    f"WHERE {c.column} IS NULL GROUP BY 4")
        elif c.kind == "unique":
            body = (f"CAST({c.column} AS VARCHAR) AS value, count(*) AS rows FROM {c.model} "
                    f"WHERE {c.column} IS NOT NULL GROUP BY 4 HAVING count(*) > 1")
        elif c.kind == "accepted_values":
            vals = ", ".join(repr(v) for v in c.values)
            body = (f"CAST({c.column} AS VARCHAR) AS value, count(*) AS rows FROM {c.model} "
                    f"WHERE {c.column} IS NOT NULL AND {c.column} NOT IN ({vals}) GROUP BY 4")
        else:
            body = (f"CAST(x.{c.column} AS VARCHAR) AS value, count(*) AS rows FROM {c.model} x "
                    f"WHERE x.{c.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {c.parent} y "
                    f"WHERE y.{c.parent_column} = x.{c.column}) GROUP BY 4")
        parts.append(head + body)
    return _q(" UNION ALL ".join(parts))


DATA_CHECK_VIOLATIONS_SQL = _violation_sql()

MONTHLY_SALES_FORECAST_SQL = _q(f"""
, latest AS (
  SELECT strptime(CAST(max(order_date_key) AS VARCHAR), '%Y%m%d')::DATE AS day FROM fact_sales
), complete AS (
  SELECT CAST(year(day) * 12 + month(day) - 1 - (day <> last_day(day))::INTEGER AS INTEGER) AS last_m FROM latest
), monthly AS (
  SELECT territory_key, CAST({_YEAR} * 12 + {_MONTH} - 1 AS INTEGER) - last_m AS x, sum(line_total) AS revenue
  FROM fact_sales, complete GROUP BY 1, 2 HAVING x <= 0
), spans AS (
  SELECT territory_key, min(x) AS first_x FROM monthly GROUP BY 1
), months AS (
  SELECT s.territory_key, g.x, CAST(COALESCE(m.revenue, 0) AS DOUBLE) AS y
  FROM spans s, generate_series(s.first_x, 0) g(x)
  LEFT JOIN monthly m ON m.territory_key IS NOT DISTINCT FROM s.territory_key AND m.x = g.x
), raw_fit AS (
  SELECT territory_key, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, avg(y) AS mean,
         count(*) AS history_months
  FROM months GROUP BY 1
), fit AS (
  SELECT * REPLACE (CASE WHEN history_months > 1 THEN slope END AS slope,
                    CASE WHEN history_months > 1 THEN intercept END AS intercept) FROM raw_fit
), seasons AS (
  SELECT f.territory_key, h, CASE WHEN count(*) >= 2 THEN avg(y - intercept - slope * x) ELSE 0 END AS season
  FROM fit f, range(1, 4) r(h), months m
  WHERE m.territory_key IS NOT DISTINCT FROM f.territory_key AND (h - x) % 12 = 0 GROUP BY 1, 2
)
SELECT f.territory_key, CAST((last_m + r.h) // 12 AS INTEGER) AS year,
       CAST((last_m + r.h) % 12 + 1 AS INTEGER) AS month, CAST(r.h AS INTEGER) AS horizon,
       greatest(COALESCE(intercept + slope * r.h + COALESCE(season, 0), mean), 0.0) AS forecast_revenue_usd,
       COALESCE(slope, 0.0) AS trend_per_month, CAST(history_months AS INTEGER) AS history_months
FROM complete, fit f, range(1, 4) r(h)
LEFT JOIN seasons s ON s.territory_key IS NOT DISTINCT FROM f.territory_key AND s.h = r.h""").replace(
    "\n, latest AS", ", latest AS", 1)
