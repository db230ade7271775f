"""DuckDB SQL for the jobs whose results SQL can state.

Each constant is one self-contained statement over the raw tables registered
as views under their own names.  It restates a job in plain window and
CASE logic so that tests can compare the distributed Spark plan with an
independent single-process evaluation.  Rounding to cents is done in exact
integer arithmetic, halves away from zero, as the jobs do.
"""

from __future__ import annotations


def r2(numerator: str, denominator: str, factor: int = 1) -> str:
    """round(n / d * factor, 2) half away from zero; NULL if d is 0 or NULL."""
    n = f"CAST(({numerator}) * 100 AS HUGEINT)"
    d = f"CAST(({denominator}) * 100 AS HUGEINT)"
    k = 100 * factor
    return (
        f"(CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * {k} + abs({d})) // (2 * abs({d}))) AS DOUBLE)"
        f" / 100.0 END)"
    )


def pct(numerator: str, denominator: str) -> str:
    return r2(numerator, denominator, 100)


def mean(expr: str) -> str:
    return (
        f"(CAST(SUM(CAST({expr} AS DECIMAL(38,2))) AS DOUBLE) / NULLIF(COUNT({expr}), 0))"
    )


FACT_DEDUP = """
fact_dedup AS (
    SELECT ProductKey, OrderDateKey, CustomerKey, OrderNumber,
           OrderQuantity, List_Price, Product_Cost, Gender
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ProductKey, OrderDateKey, CustomerKey, OrderNumber
            ORDER BY OrderQuantity ASC NULLS LAST, List_Price ASC NULLS LAST,
                     Product_Cost ASC NULLS LAST, Gender ASC NULLS LAST) AS rn
        FROM factsalestable)
    WHERE rn = 1
)"""

TITLE_COLOR = (
    "trim(array_to_string(list_transform(string_split(lower(p.Color), ' '), "
    "lambda w: upper(left(w, 1)) || substr(w, 2)), ' '), ' ')"
)

UNIFIED = FACT_DEDUP + f""",
unified AS (
    SELECT f.OrderNumber AS order_number, f.OrderDateKey AS order_date_key,
           CAST(d.FullDateAlternateKey AS DATE) AS order_date,
           CAST(d.CalendarYear AS INTEGER) AS order_year, d.EnglishMonthName AS order_month,
           f.CustomerKey AS customer_key, trim(c.CustomerName, ' ') AS customer_name,
           trim(upper(c.Gender), ' ') AS customer_gender,
           trim(upper(c.MaritalStatus), ' ') AS customer_marital_status,
           g.GeographyKey AS geography_key, trim(g.City, ' ') AS city,
           trim(g.Region, ' ') AS region, trim(g.Country, ' ') AS country,
           f.ProductKey AS product_key, trim(p.Product_Name, ' ') AS product_name,
           {TITLE_COLOR} AS product_color,
           trim(s.ProductSubcategoryName, ' ') AS product_subcategory,
           trim(k.ProductCategoryName, ' ') AS product_category,
           f.OrderQuantity AS order_quantity, f.List_Price AS list_price,
           f.Product_Cost AS product_cost, p.StandardCost AS standard_cost,
           p.ListPrice AS product_list_price,
           CAST(f.OrderQuantity * f.List_Price AS DECIMAL(38,2)) AS total_sales,
           CAST(f.OrderQuantity * f.Product_Cost AS DECIMAL(38,2)) AS total_cost,
           CAST(f.OrderQuantity * f.List_Price - f.OrderQuantity * f.Product_Cost
                AS DECIMAL(38,2)) AS gross_profit
    FROM fact_dedup f
    LEFT JOIN dimcustomertable c ON f.CustomerKey = c.CustomerKey
    LEFT JOIN dimregiontable g ON c.GeographyKey = g.GeographyKey
    LEFT JOIN dimdatetable d ON f.OrderDateKey = d.DateKey
    LEFT JOIN dimproducttable p ON f.ProductKey = p.ProductKey
    LEFT JOIN dimproductsubcategorytable s ON p.ProductSubcategoryKey = s.ProductSubcategoryKey
    LEFT JOIN dimproductcategorytable k ON s.ProductCategoryKey = k.ProductCategoryKey
)"""

MARGIN = f"CASE WHEN total_sales > 0 THEN {pct('gross_profit', 'total_sales')} ELSE 0.0 END"
MARKUP = f"CASE WHEN total_cost > 0 THEN {pct('total_sales - total_cost', 'total_cost')} ELSE 0.0 END"


def _score_le(col: str, cuts: tuple) -> str:
    return (f"CASE WHEN {col} <= {cuts[0]} THEN 5 WHEN {col} <= {cuts[1]} THEN 4 "
            f"WHEN {col} <= {cuts[2]} THEN 3 WHEN {col} <= {cuts[3]} THEN 2 ELSE 1 END")


def _score_ge(col: str, cuts: tuple) -> str:
    return (f"CASE WHEN {col} >= {cuts[0]} THEN 5 WHEN {col} >= {cuts[1]} THEN 4 "
            f"WHEN {col} >= {cuts[2]} THEN 3 WHEN {col} >= {cuts[3]} THEN 2 ELSE 1 END")


SEGMENT = """CASE
        WHEN rfm_score >= 13 THEN 'Champions'
        WHEN rfm_score >= 10 AND recency_score >= 4 THEN 'Loyal Customers'
        WHEN rfm_score >= 10 THEN 'At Risk'
        WHEN rfm_score >= 7 AND monetary_score >= 4 THEN 'Big Spenders'
        WHEN rfm_score >= 7 THEN 'Potential Loyalists'
        WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'New Customers'
        WHEN recency_score <= 2 AND frequency_score >= 3 THEN 'Hibernating'
        WHEN recency_score <= 2 THEN 'Lost Customers'
        ELSE 'Occasional Buyers' END"""


def customer_ctes(as_of: str = "(SELECT max(order_date) FROM unified)",
                  frequency: tuple = (20, 10, 5, 2),
                  monetary: tuple = (10000, 5000, 1000, 100)) -> str:
    return f""",
customer_metrics AS (
    SELECT customer_key, COUNT(order_number) AS total_orders,
           CAST(SUM(total_sales) AS DECIMAL(38,2)) AS lifetime_value,
           CAST(SUM(order_quantity) AS BIGINT) AS total_items_purchased,
           {mean('total_sales')} AS avg_order_value,
           MIN(order_date) AS first_purchase_date, MAX(order_date) AS last_purchase_date,
           CAST(datediff('day', MAX(order_date), {as_of}) AS INTEGER) AS days_since_last_purchase,
           CAST(datediff('day', MIN(order_date), MAX(order_date)) AS INTEGER) AS customer_tenure_days
    FROM unified GROUP BY customer_key
),
customer_scores AS (
    SELECT *, recency_score + frequency_score + monetary_score AS rfm_score
    FROM (SELECT *,
            {_score_le('days_since_last_purchase', (30, 90, 180, 365))} AS recency_score,
            {_score_ge('total_orders', frequency)} AS frequency_score,
            {_score_ge('lifetime_value', monetary)} AS monetary_score
          FROM customer_metrics)
),
customer_segmented AS (
    SELECT *, {SEGMENT} AS customer_segment FROM customer_scores
)"""


PRODUCTS = f""",
margin_lines AS (
    SELECT *, {MARGIN} AS profit_margin_pct FROM unified
),
product_metrics AS (
    SELECT product_key, product_name, product_category, product_subcategory,
           CAST(SUM(total_sales) AS DECIMAL(38,2)) AS total_revenue,
           CAST(SUM(gross_profit) AS DECIMAL(38,2)) AS total_profit,
           CAST(SUM(order_quantity) AS BIGINT) AS units_sold,
           COUNT(order_number) AS number_of_orders,
           {mean('profit_margin_pct')} AS avg_profit_margin_pct
    FROM margin_lines
    GROUP BY product_key, product_name, product_category, product_subcategory
),
pareto_raw AS (
    SELECT *,
        CAST(row_number() OVER w AS INTEGER) AS revenue_rank,
        CAST(SUM(total_revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             AS DECIMAL(38,2)) AS cumulative_revenue,
        SUM(total_revenue) OVER () AS grand_total
    FROM product_metrics
    WINDOW w AS (ORDER BY total_revenue DESC NULLS LAST, product_key ASC NULLS LAST,
                 product_name ASC NULLS LAST, product_category ASC NULLS LAST,
                 product_subcategory ASC NULLS LAST)
),
pareto AS (
    SELECT * EXCLUDE (grand_total),
        {pct('total_revenue', 'grand_total')} AS revenue_contribution_pct,
        {pct('cumulative_revenue', 'grand_total')} AS cumulative_revenue_pct
    FROM pareto_raw
),
abc AS (
    SELECT *, CASE WHEN cumulative_revenue_pct <= 80 THEN 'A - High Value'
                   WHEN cumulative_revenue_pct <= 95 THEN 'B - Medium Value'
                   ELSE 'C - Low Value' END AS abc_classification
    FROM pareto
),
product_classes AS (
    SELECT *, CASE
        WHEN abc_classification = 'A - High Value' AND avg_profit_margin_pct >= 30 THEN 'Star Product'
        WHEN abc_classification = 'A - High Value' THEN 'High Volume'
        WHEN abc_classification = 'C - Low Value' AND units_sold < 100 THEN 'Slow Mover'
        WHEN avg_profit_margin_pct < 10 THEN 'Low Margin'
        ELSE 'Standard' END AS performance_status
    FROM abc
)"""

ENRICHED = UNIFIED + customer_ctes() + PRODUCTS + f""",
featured AS (
    SELECT u.*, {MARGIN} AS profit_margin_pct, {MARKUP} AS markup_pct,
        CASE WHEN total_sales >= 5000 THEN 'High Value' WHEN total_sales >= 1000 THEN 'Medium Value'
             WHEN total_sales >= 100 THEN 'Low Value' ELSE 'Micro Transaction' END AS order_value_category,
        CAST(quarter(order_date) AS INTEGER) AS quarter,
        CAST(month(order_date) AS INTEGER) AS month_num,
        CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week
    FROM unified u
),
featured2 AS (
    SELECT *,
        CASE WHEN profit_margin_pct >= 40 THEN 'Highly Profitable' WHEN profit_margin_pct >= 25 THEN 'Profitable'
             WHEN profit_margin_pct >= 10 THEN 'Moderately Profitable' WHEN profit_margin_pct > 0 THEN 'Low Profit'
             ELSE 'Unprofitable' END AS profitability_status,
        CASE WHEN list_price >= 1000 THEN 'Premium' WHEN list_price >= 100 THEN 'Mid-Range'
             ELSE 'Budget' END AS price_tier,
        coalesce(order_quantity >= 20, false) AS is_bulk_order,
        coalesce(day_of_week IN (1, 7), false) AS is_weekend,
        CASE WHEN month_num IN (12, 1, 2) THEN 'Winter' WHEN month_num IN (3, 4, 5) THEN 'Spring'
             WHEN month_num IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
    FROM featured
),
joined AS (
    SELECT l.*, c.total_orders, c.lifetime_value, c.avg_order_value, c.days_since_last_purchase,
           c.customer_tenure_days, c.rfm_score, c.customer_segment,
           p.abc_classification, p.performance_status, p.revenue_contribution_pct
    FROM featured2 l
    LEFT JOIN customer_segmented c ON l.customer_key = c.customer_key
    LEFT JOIN product_classes p ON l.product_key = p.product_key
),
enriched AS (
    SELECT order_number, order_date_key, order_date, order_year, order_month, customer_key,
        customer_name, customer_gender, customer_marital_status, geography_key, city, region,
        country, product_key, product_name, product_color, product_subcategory, product_category,
        order_quantity, list_price, product_cost, standard_cost, product_list_price, total_sales,
        total_cost, gross_profit, profit_margin_pct, markup_pct, order_value_category,
        profitability_status, price_tier, is_bulk_order, quarter, month_num, day_of_week,
        is_weekend, season, total_orders, lifetime_value, avg_order_value,
        days_since_last_purchase, customer_tenure_days, rfm_score, customer_segment,
        abc_classification, performance_status, revenue_contribution_pct,
        coalesce(customer_segment IN ('At Risk', 'Hibernating', 'Lost Customers')
                 OR performance_status = 'Slow Mover'
                 OR profitability_status = 'Unprofitable', false) AS needs_attention,
        coalesce(order_value_category = 'High Value'
                 AND customer_segment IN ('Champions', 'Loyal Customers', 'Big Spenders'),
                 false) AS high_value_transaction
    FROM joined
)"""

LINE_KEY = "ProductKey AS product_key, OrderDateKey AS order_date_key, CustomerKey AS customer_key, OrderNumber AS order_number"

FACT_LINES = FACT_DEDUP + f""",
fact_lines AS (
    SELECT {LINE_KEY}, OrderQuantity AS order_quantity, List_Price AS list_price,
           CAST(OrderQuantity * List_Price AS DECIMAL(38,2)) AS total_sales,
           CAST(OrderQuantity * Product_Cost AS DECIMAL(38,2)) AS total_cost,
           CAST(OrderQuantity * List_Price - OrderQuantity * Product_Cost AS DECIMAL(38,2)) AS gross_profit
    FROM fact_dedup
)"""

DEDUPLICATE_SALES = "WITH " + FACT_DEDUP + " SELECT * FROM fact_dedup"

FILL_MISSING_GENDER = "WITH " + FACT_DEDUP + """
SELECT ProductKey, OrderDateKey, CustomerKey, OrderNumber, OrderQuantity, List_Price, Product_Cost,
       coalesce(Gender, 'Unknown') AS Gender
FROM fact_dedup"""

PROFITABILITY_METRICS = "WITH " + FACT_LINES + f"""
SELECT product_key, order_date_key, customer_key, order_number, total_sales, total_cost, gross_profit,
       {MARGIN} AS profit_margin_pct, {MARKUP} AS markup_pct
FROM fact_lines"""

ORDER_VALUE_CATEGORY = "WITH " + FACT_LINES + """
SELECT product_key, order_date_key, customer_key, order_number, total_sales,
       CASE WHEN total_sales >= 5000 THEN 'High Value' WHEN total_sales >= 1000 THEN 'Medium Value'
            WHEN total_sales >= 100 THEN 'Low Value' ELSE 'Micro Transaction' END AS order_value_category
FROM fact_lines"""

PROFITABILITY_STATUS = "WITH " + FACT_LINES + f""",
m AS (SELECT *, {MARGIN} AS profit_margin_pct FROM fact_lines)
SELECT product_key, order_date_key, customer_key, order_number, profit_margin_pct,
       CASE WHEN profit_margin_pct >= 40 THEN 'Highly Profitable' WHEN profit_margin_pct >= 25 THEN 'Profitable'
            WHEN profit_margin_pct >= 10 THEN 'Moderately Profitable' WHEN profit_margin_pct > 0 THEN 'Low Profit'
            ELSE 'Unprofitable' END AS profitability_status
FROM m"""

PRICE_TIER = "WITH " + FACT_LINES + """
SELECT product_key, order_date_key, customer_key, order_number, list_price,
       CASE WHEN list_price >= 1000 THEN 'Premium' WHEN list_price >= 100 THEN 'Mid-Range'
            ELSE 'Budget' END AS price_tier
FROM fact_lines"""

BULK_ORDER_FLAG = "WITH " + FACT_LINES + """
SELECT product_key, order_date_key, customer_key, order_number, order_quantity,
       coalesce(order_quantity >= 20, false) AS is_bulk_order
FROM fact_lines"""

DATED_FACT = FACT_DEDUP + f""",
dated AS (
    SELECT {LINE_KEY}, CAST(d.FullDateAlternateKey AS DATE) AS order_date
    FROM fact_dedup f LEFT JOIN dimdatetable d ON f.OrderDateKey = d.DateKey
)"""

CALENDAR_FEATURES = "WITH " + DATED_FACT + """
SELECT product_key, order_date_key, customer_key, order_number, order_date,
       CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(month(order_date) AS INTEGER) AS month_num,
       CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week,
       coalesce(dayofweek(order_date) IN (0, 6), false) AS is_weekend
FROM dated"""

SEASON = "WITH " + DATED_FACT + """
SELECT product_key, order_date_key, customer_key, order_number,
       CAST(month(order_date) AS INTEGER) AS month_num,
       CASE WHEN month(order_date) IN (12, 1, 2) THEN 'Winter' WHEN month(order_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(order_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season
FROM dated"""

STANDARDIZE_CUSTOMERS = """
SELECT CustomerKey, GeographyKey, trim(CustomerName, ' ') AS CustomerName,
       trim(upper(Gender), ' ') AS Gender, trim(upper(MaritalStatus), ' ') AS MaritalStatus
FROM dimcustomertable"""

STANDARDIZE_GEOGRAPHY = """
SELECT GeographyKey, trim(City, ' ') AS City, trim(Region, ' ') AS Region, trim(Country, ' ') AS Country
FROM dimregiontable"""

STANDARDIZE_PRODUCTS = f"""
SELECT ProductKey, ProductSubcategoryKey, trim(Product_Name, ' ') AS Product_Name,
       {TITLE_COLOR} AS Color, StandardCost, ListPrice
FROM dimproducttable p"""

UNIFY_SALES = "WITH " + UNIFIED + " SELECT * FROM unified"

ENRICH_SALES = "WITH " + ENRICHED + " SELECT * FROM enriched"

CUSTOMER_METRICS = "WITH " + UNIFIED + customer_ctes() + " SELECT * FROM customer_metrics"

RFM_SCORES = "WITH " + UNIFIED + customer_ctes() + """
SELECT customer_key, recency_score, frequency_score, monetary_score, rfm_score FROM customer_scores"""

CUSTOMER_SEGMENTS = "WITH " + UNIFIED + customer_ctes() + """
SELECT customer_key, rfm_score, customer_segment FROM customer_segmented"""

PRODUCT_METRICS = "WITH " + UNIFIED + PRODUCTS + " SELECT * FROM product_metrics"

REVENUE_PARETO = "WITH " + UNIFIED + PRODUCTS + """
SELECT product_key, product_name, product_category, product_subcategory, total_revenue, revenue_rank,
       cumulative_revenue, revenue_contribution_pct, cumulative_revenue_pct
FROM pareto"""

ABC_CLASSIFICATION = "WITH " + UNIFIED + PRODUCTS + """
SELECT product_key, product_name, product_category, product_subcategory, cumulative_revenue_pct,
       abc_classification
FROM abc"""

PERFORMANCE_STATUS = "WITH " + UNIFIED + PRODUCTS + """
SELECT product_key, product_name, product_category, product_subcategory, abc_classification,
       avg_profit_margin_pct, units_sold, performance_status
FROM product_classes"""

W = "WITH " + ENRICHED

ABC_DISTRIBUTION = "WITH " + UNIFIED + PRODUCTS + """
SELECT abc_classification, COUNT(*) AS product_count,
       CAST(SUM(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(CAST(revenue_contribution_pct AS DECIMAL(38,2))) AS DOUBLE) AS revenue_pct
FROM product_classes GROUP BY abc_classification"""

SEGMENT_DISTRIBUTION = "WITH " + UNIFIED + customer_ctes() + """
SELECT customer_segment, COUNT(*) AS count FROM customer_segmented GROUP BY customer_segment"""

TOP_PRODUCTS_BY_REVENUE = "WITH " + UNIFIED + PRODUCTS + """
SELECT * FROM product_metrics
ORDER BY total_revenue DESC NULLS LAST, product_key ASC NULLS LAST, product_name ASC NULLS LAST,
         product_category ASC NULLS LAST, product_subcategory ASC NULLS LAST
LIMIT 10"""

SEASONAL_SALES = "WITH " + UNIFIED + """
SELECT product_category,
       CASE WHEN month(order_date) IN (12, 1, 2) THEN 'Winter' WHEN month(order_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(order_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season,
       CAST(SUM(total_sales) AS DECIMAL(38,2)) AS season_sales, COUNT(order_number) AS order_count
FROM unified GROUP BY 1, 2"""

YOY_GROWTH = "WITH " + UNIFIED + f""",
yearly AS (
    SELECT product_category, order_year, CAST(SUM(total_sales) AS DECIMAL(38,2)) AS yearly_sales
    FROM unified GROUP BY product_category, order_year
),
prev AS (
    SELECT *, lag(yearly_sales) OVER (PARTITION BY product_category ORDER BY order_year ASC NULLS FIRST)
              AS previous_year_sales
    FROM yearly
)
SELECT product_category, order_year, yearly_sales, previous_year_sales,
       {pct('yearly_sales - previous_year_sales', 'previous_year_sales')} AS yoy_growth_pct
FROM prev"""

BUSINESS_FLAGS = W + """
SELECT product_key, order_date_key, customer_key, order_number, customer_segment, performance_status,
       profitability_status, order_value_category, needs_attention, high_value_transaction
FROM enriched"""

CUSTOMER_GEOGRAPHY = W + """
SELECT customer_key, max(country) AS country, max(region) AS region, max(city) AS city
FROM enriched GROUP BY customer_key"""


def _distinct_keeping_null(cond: str, key: str) -> str:
    return (f"(COUNT(DISTINCT CASE WHEN {cond} THEN {key} END) + "
            f"coalesce(MAX(CASE WHEN ({cond}) AND {key} IS NULL THEN 1 ELSE 0 END), 0))")


KPI_COLUMNS = f"""
       CAST(SUM(total_sales) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(gross_profit) AS DECIMAL(38,2)) AS total_profit,
       {mean('profit_margin_pct')} AS avg_margin,
       {_distinct_keeping_null('true', 'customer_key')} AS total_customers,
       COUNT(*) AS total_orders,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE CAST(SUM(total_sales) AS DOUBLE) / COUNT(*) END AS avg_order_value"""

ACTION_COLUMNS = f"""
       {_distinct_keeping_null("customer_segment IN ('At Risk', 'Hibernating', 'Lost Customers')", 'customer_key')} AS at_risk_customers,
       {_distinct_keeping_null("performance_status = 'Slow Mover'", 'product_key')} AS slow_moving_products,
       COUNT(*) FILTER (WHERE profitability_status = 'Unprofitable') AS unprofitable_orders"""

OPPORTUNITY_COLUMNS = f"""
       {_distinct_keeping_null("customer_segment = 'Champions'", 'customer_key')} AS champions,
       {_distinct_keeping_null("performance_status = 'Star Product'", 'product_key')} AS star_products,
       COUNT(*) FILTER (WHERE high_value_transaction) AS high_value_trans"""

HEADLINE_KPIS = W + f" SELECT {KPI_COLUMNS} FROM enriched"
PRIORITY_ACTIONS = W + f" SELECT {ACTION_COLUMNS} FROM enriched"
TOP_OPPORTUNITIES = W + f" SELECT {OPPORTUNITY_COLUMNS} FROM enriched"
INSIGHT_REPORT = W + f" SELECT {KPI_COLUMNS}, {ACTION_COLUMNS}, {OPPORTUNITY_COLUMNS} FROM enriched"

SEGMENT_PERFORMANCE = W + f""",
seg AS (
    SELECT customer_segment, COUNT(DISTINCT customer_key) AS customer_count,
           CAST(SUM(total_sales) AS DECIMAL(38,2)) AS segment_revenue,
           {mean('lifetime_value')} AS avg_lifetime_value,
           CAST(SUM(rfm_score) AS DOUBLE) / NULLIF(COUNT(rfm_score), 0) AS avg_rfm_score
    FROM enriched GROUP BY customer_segment
),
tot AS (SELECT *, SUM(segment_revenue) OVER () AS all_revenue FROM seg)
SELECT customer_segment, customer_count, segment_revenue, avg_lifetime_value, avg_rfm_score,
       {pct('segment_revenue', 'all_revenue')} AS revenue_pct
FROM tot"""

CATEGORY_PERFORMANCE = W + f""",
cat AS (
    SELECT product_category, CAST(SUM(total_sales) AS DECIMAL(38,2)) AS category_revenue,
           CAST(SUM(gross_profit) AS DECIMAL(38,2)) AS category_profit,
           {mean('profit_margin_pct')} AS avg_margin_pct,
           CAST(SUM(order_quantity) AS BIGINT) AS units_sold
    FROM enriched GROUP BY product_category
),
tot AS (SELECT *, SUM(category_revenue) OVER () AS all_revenue FROM cat)
SELECT product_category, category_revenue, category_profit, avg_margin_pct, units_sold,
       {pct('category_revenue', 'all_revenue')} AS revenue_pct
FROM tot"""

TOP_CITIES = W + """
SELECT city, region, country, CAST(SUM(total_sales) AS DECIMAL(38,2)) AS city_revenue,
       COUNT(order_number) AS order_count
FROM enriched GROUP BY city, region, country
ORDER BY city_revenue DESC NULLS LAST, city ASC NULLS LAST, region ASC NULLS LAST, country ASC NULLS LAST
LIMIT 10"""

MARTS = f""",
customer_summary AS (
    SELECT customer_key, customer_name, customer_gender, customer_marital_status, customer_segment,
           COUNT(order_number) AS total_orders,
           CAST(SUM(total_sales) AS DECIMAL(38,2)) AS lifetime_revenue,
           CAST(SUM(gross_profit) AS DECIMAL(38,2)) AS lifetime_profit,
           {mean('total_sales')} AS avg_order_value,
           {mean('profit_margin_pct')} AS avg_profit_margin,
           CAST(SUM(order_quantity) AS BIGINT) AS total_items_purchased,
           MAX(order_date) AS last_purchase_date, MIN(order_date) AS first_purchase_date,
           COUNT(DISTINCT product_category) AS product_categories_purchased,
           COUNT(*) FILTER (WHERE high_value_transaction) AS high_value_orders,
           CAST(datediff('day', MIN(order_date), MAX(order_date)) AS INTEGER) AS customer_tenure_days
    FROM enriched
    GROUP BY customer_key, customer_name, customer_gender, customer_marital_status, customer_segment
),
product_summary AS (
    SELECT product_key, product_name, product_category, product_subcategory, product_color,
           abc_classification, performance_status,
           CAST(SUM(total_sales) AS DECIMAL(38,2)) AS total_revenue,
           CAST(SUM(gross_profit) AS DECIMAL(38,2)) AS total_profit,
           {mean('profit_margin_pct')} AS avg_profit_margin,
           CAST(SUM(order_quantity) AS BIGINT) AS units_sold,
           COUNT(order_number) AS number_of_orders,
           COUNT(DISTINCT customer_key) AS unique_customers,
           {mean('list_price')} AS avg_selling_price,
           MAX(order_date) AS last_sale_date
    FROM enriched
    GROUP BY product_key, product_name, product_category, product_subcategory, product_color,
             abc_classification, performance_status
),
monthly AS (
    SELECT order_year, order_month, month_num, quarter, season, product_category,
           CAST(SUM(total_sales) AS DECIMAL(38,2)) AS monthly_revenue,
           CAST(SUM(gross_profit) AS DECIMAL(38,2)) AS monthly_profit,
           {mean('profit_margin_pct')} AS avg_profit_margin,
           CAST(SUM(order_quantity) AS BIGINT) AS units_sold,
           COUNT(order_number) AS total_orders,
           COUNT(DISTINCT customer_key) AS unique_customers,
           {mean('total_sales')} AS avg_order_value
    FROM enriched GROUP BY order_year, order_month, month_num, quarter, season, product_category
),
monthly_prev AS (
    SELECT *, lag(monthly_revenue) OVER (PARTITION BY product_category
               ORDER BY order_year ASC NULLS FIRST, month_num ASC NULLS FIRST) AS previous_month_revenue
    FROM monthly
),
monthly_summary AS (
    SELECT *, {pct('monthly_revenue - previous_month_revenue', 'previous_month_revenue')} AS mom_growth_pct
    FROM monthly_prev
),
regional_summary AS (
    SELECT country, region, city, product_category,
           CAST(SUM(total_sales) AS DECIMAL(38,2)) AS regional_revenue,
           CAST(SUM(gross_profit) AS DECIMAL(38,2)) AS regional_profit,
           {mean('profit_margin_pct')} AS avg_profit_margin,
           CAST(SUM(order_quantity) AS BIGINT) AS units_sold,
           COUNT(order_number) AS total_orders,
           COUNT(DISTINCT customer_key) AS unique_customers,
           {mean('total_sales')} AS avg_order_value
    FROM enriched GROUP BY country, region, city, product_category
)"""

WM = W + MARTS

CUSTOMER_SUMMARY = WM + " SELECT * FROM customer_summary"
PRODUCT_SUMMARY = WM + " SELECT * FROM product_summary"
MONTHLY_SALES_SUMMARY = WM + " SELECT * FROM monthly_summary"
REGIONAL_SUMMARY = WM + " SELECT * FROM regional_summary"

TOP_CUSTOMERS_BY_REVENUE = WM + """
SELECT * FROM customer_summary
ORDER BY lifetime_revenue DESC NULLS LAST, customer_key ASC NULLS LAST, customer_name ASC NULLS LAST,
         customer_gender ASC NULLS LAST, customer_marital_status ASC NULLS LAST,
         customer_segment ASC NULLS LAST
LIMIT 10"""

TOP_PRODUCT_MARTS_BY_REVENUE = WM + """
SELECT * FROM product_summary
ORDER BY total_revenue DESC NULLS LAST, product_key ASC NULLS LAST, product_name ASC NULLS LAST,
         product_category ASC NULLS LAST, product_subcategory ASC NULLS LAST,
         product_color ASC NULLS LAST, abc_classification ASC NULLS LAST,
         performance_status ASC NULLS LAST
LIMIT 10"""

TOP_REGIONAL_GROUPS = WM + """
SELECT * FROM regional_summary
ORDER BY regional_revenue DESC NULLS LAST, country ASC NULLS LAST, region ASC NULLS LAST,
         city ASC NULLS LAST, product_category ASC NULLS LAST
LIMIT 10"""

LATEST_MONTHS = WM + """
SELECT * FROM monthly_summary
ORDER BY order_year DESC NULLS LAST, month_num DESC NULLS LAST, product_category ASC NULLS LAST
LIMIT 10"""

VW_PRODUCT_PERFORMANCE = WM + f""",
t AS (
    SELECT *, SUM(total_revenue) OVER () AS all_revenue,
           row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_key ASC NULLS LAST,
               product_name ASC NULLS LAST, product_category ASC NULLS LAST,
               product_subcategory ASC NULLS LAST, product_color ASC NULLS LAST,
               abc_classification ASC NULLS LAST, performance_status ASC NULLS LAST) AS rn
    FROM product_summary
)
SELECT product_key, product_name, product_category, product_subcategory, product_color,
       abc_classification, performance_status,
       coalesce(total_revenue, 0) AS total_revenue, coalesce(total_profit, 0) AS total_profit,
       coalesce(avg_profit_margin, 0.0) AS avg_profit_margin_pct,
       coalesce(units_sold, 0) AS total_quantity_sold, coalesce(number_of_orders, 0) AS number_of_orders,
       coalesce(unique_customers, 0) AS unique_customers,
       coalesce(avg_selling_price, 0.0) AS avg_selling_price,
       {r2('total_revenue', 'number_of_orders')} AS avg_order_value,
       {pct('total_revenue', 'all_revenue')} AS revenue_contribution_pct,
       CAST(rn AS INTEGER) AS product_rank_by_revenue, last_sale_date
FROM t"""

VW_CUSTOMER_BEHAVIOR = WM + f""",
geo AS (
    SELECT customer_key, max(country) AS country, max(region) AS region, max(city) AS city
    FROM enriched GROUP BY customer_key
),
t AS (
    SELECT s.*, g.country, g.region, g.city, SUM(s.lifetime_revenue) OVER () AS all_revenue,
           row_number() OVER (ORDER BY s.lifetime_revenue DESC NULLS LAST, s.customer_key ASC NULLS LAST,
               s.customer_name ASC NULLS LAST, s.customer_gender ASC NULLS LAST,
               s.customer_marital_status ASC NULLS LAST, s.customer_segment ASC NULLS LAST) AS rn
    FROM customer_summary s LEFT JOIN geo g ON s.customer_key = g.customer_key
)
SELECT customer_key, customer_name, customer_gender, customer_marital_status, customer_segment,
       country, region, city,
       coalesce(total_orders, 0) AS total_orders, coalesce(lifetime_revenue, 0) AS total_revenue,
       coalesce(lifetime_profit, 0) AS total_profit, coalesce(avg_order_value, 0.0) AS avg_order_value,
       coalesce(avg_profit_margin, 0.0) AS avg_profit_margin_pct,
       coalesce(total_items_purchased, 0) AS total_quantity_purchased,
       coalesce(product_categories_purchased, 0) AS product_categories_purchased,
       coalesce(high_value_orders, 0) AS high_value_orders,
       first_purchase_date, last_purchase_date,
       coalesce(customer_tenure_days, 0) AS customer_tenure_days,
       coalesce(total_orders > 1, false) AS is_repeat_customer,
       {r2('total_orders', 'customer_tenure_days', 30)} AS purchase_frequency_per_month,
       {pct('lifetime_revenue', 'all_revenue')} AS customer_revenue_contribution_pct,
       CAST(rn AS INTEGER) AS customer_rank_by_revenue
FROM t"""

VW_DAILY_ANALYTICS = W + f""",
d AS (
    SELECT order_date, max(day_of_week) AS day_of_week, max(is_weekend) AS is_weekend,
           max(order_month) AS order_month, max(month_num) AS month_num, max(quarter) AS quarter,
           max(order_year) AS order_year, max(season) AS season,
           CAST(coalesce(SUM(total_sales), 0) AS DECIMAL(38,2)) AS daily_revenue,
           CAST(coalesce(SUM(gross_profit), 0) AS DECIMAL(38,2)) AS daily_profit,
           COUNT(DISTINCT order_number) AS number_of_orders,
           COUNT(DISTINCT customer_key) AS number_of_customers,
           CAST(coalesce(SUM(order_quantity), 0) AS BIGINT) AS quantity_sold
    FROM enriched GROUP BY order_date
),
p AS (SELECT *, lag(daily_revenue) OVER (ORDER BY order_date ASC NULLS FIRST) AS previous_day_revenue FROM d)
SELECT order_date, strftime(order_date, '%A') AS day_name, day_of_week, is_weekend, order_month,
       month_num, quarter, order_year, season, daily_revenue, daily_profit,
       {pct('daily_profit', 'daily_revenue')} AS profit_margin_pct,
       number_of_orders, number_of_customers, quantity_sold,
       {r2('daily_revenue', 'number_of_orders')} AS avg_order_value,
       {r2('quantity_sold', 'number_of_orders')} AS avg_items_per_order,
       previous_day_revenue,
       {pct('daily_revenue - previous_day_revenue', 'previous_day_revenue')} AS revenue_growth_pct
FROM p"""

VW_REGION_ANALYTICS = W + f""",
g AS (
    SELECT country, region, city,
           CAST(coalesce(SUM(total_sales), 0) AS DECIMAL(38,2)) AS total_revenue,
           CAST(coalesce(SUM(gross_profit), 0) AS DECIMAL(38,2)) AS total_profit,
           COUNT(DISTINCT order_number) AS total_orders,
           COUNT(DISTINCT customer_key) AS total_customers,
           CAST(coalesce(SUM(order_quantity), 0) AS BIGINT) AS quantity_sold
    FROM enriched GROUP BY country, region, city
),
t AS (
    SELECT *, SUM(total_revenue) OVER () AS all_revenue,
           row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, country ASC NULLS LAST,
                              region ASC NULLS LAST, city ASC NULLS LAST) AS rn
    FROM g
)
SELECT coalesce(country, 'Unknown') AS country, coalesce(region, 'Unknown') AS region,
       coalesce(city, 'Unknown') AS city, total_revenue, total_profit,
       {pct('total_profit', 'total_revenue')} AS profit_margin_pct,
       total_orders, total_customers, quantity_sold,
       {r2('total_revenue', 'total_orders')} AS avg_order_value,
       {r2('total_revenue', 'total_customers')} AS revenue_per_customer,
       {pct('total_revenue', 'all_revenue')} AS revenue_contribution_pct,
       CAST(rn AS INTEGER) AS regional_rank_by_revenue
FROM t"""

VW_CUSTOMER_PRODUCT_BREAKDOWN = W + f""",
g AS (
    SELECT customer_key, product_key, max(customer_name) AS customer_name,
           max(customer_segment) AS customer_segment, max(region) AS region, max(country) AS country,
           max(product_name) AS product_name, max(product_category) AS product_category,
           max(product_subcategory) AS product_subcategory,
           CAST(coalesce(SUM(total_sales), 0) AS DECIMAL(38,2)) AS total_revenue,
           CAST(coalesce(SUM(order_quantity), 0) AS BIGINT) AS total_quantity_purchased,
           CAST(coalesce(SUM(gross_profit), 0) AS DECIMAL(38,2)) AS total_profit,
           COUNT(DISTINCT order_number) AS number_of_orders
    FROM enriched GROUP BY customer_key, product_key
),
t AS (
    SELECT *, SUM(total_revenue) OVER (PARTITION BY customer_key) AS customer_revenue,
           SUM(total_revenue) OVER (PARTITION BY product_key) AS product_revenue,
           row_number() OVER (PARTITION BY customer_key
                              ORDER BY total_revenue DESC NULLS LAST, product_key ASC NULLS LAST) AS rc,
           row_number() OVER (PARTITION BY product_key
                              ORDER BY total_revenue DESC NULLS LAST, customer_key ASC NULLS LAST) AS rp
    FROM g
)
SELECT customer_key, customer_name, customer_segment, region, country, product_key, product_name,
       product_category, product_subcategory, total_revenue, total_quantity_purchased, total_profit,
       number_of_orders,
       {r2('total_revenue', 'number_of_orders')} AS avg_order_value,
       {r2('total_quantity_purchased', 'number_of_orders')} AS avg_quantity_per_order,
       {pct('total_revenue', 'customer_revenue')} AS customer_product_revenue_contribution_pct,
       {pct('total_revenue', 'product_revenue')} AS product_revenue_contribution_pct,
       CAST(rc AS INTEGER) AS product_rank_for_customer, CAST(rp AS INTEGER) AS customer_rank_for_product
FROM t"""

SEGMENT_CATEGORY_REVENUE = W + f""",
g AS (
    SELECT customer_segment, product_category, CAST(SUM(total_sales) AS DECIMAL(38,2)) AS revenue,
           COUNT(DISTINCT customer_key) AS customers, COUNT(*) AS lines
    FROM enriched GROUP BY customer_segment, product_category
),
t AS (SELECT *, SUM(revenue) OVER (PARTITION BY customer_segment) AS seg_revenue FROM g)
SELECT customer_segment, product_category, revenue, customers, lines,
       {pct('revenue', 'seg_revenue')} AS share_of_segment_pct
FROM t"""

ABC_SEGMENT_MATRIX = W + f""",
g AS (
    SELECT customer_segment, abc_classification, CAST(SUM(total_sales) AS DECIMAL(38,2)) AS revenue,
           COUNT(*) AS lines, COUNT(DISTINCT customer_key) AS customers,
           COUNT(DISTINCT product_key) AS products
    FROM enriched GROUP BY customer_segment, abc_classification
),
t AS (SELECT *, (SELECT SUM(total_sales) FROM enriched) AS all_revenue FROM g)
SELECT customer_segment, abc_classification, revenue, lines, customers, products,
       {pct('revenue', 'all_revenue')} AS share_of_total_pct
FROM t"""

RETURNS_AND_LOSSES = W + """
SELECT product_category,
       COUNT(*) FILTER (WHERE order_quantity < 0) AS return_lines,
       CAST(coalesce(SUM(total_sales) FILTER (WHERE order_quantity < 0), 0) AS DECIMAL(38,2)) AS return_value,
       COUNT(*) FILTER (WHERE gross_profit < 0) AS loss_lines,
       CAST(coalesce(SUM(gross_profit) FILTER (WHERE gross_profit < 0), 0) AS DECIMAL(38,2)) AS loss_amount
FROM enriched GROUP BY product_category"""

CUSTOMER_COHORT_RETENTION = "WITH " + UNIFIED + f""",
l AS (SELECT customer_key, order_date FROM unified WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_key, CAST(date_trunc('month', MIN(order_date)) AS DATE) AS cohort_month FROM l GROUP BY customer_key),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month),
a AS (
    SELECT c.cohort_month,
           CAST(12 * (year(l.order_date) - year(c.cohort_month)) + (month(l.order_date) - month(c.cohort_month)) AS INTEGER) AS months_since,
           COUNT(DISTINCT l.customer_key) AS active_customers
    FROM l JOIN c USING (customer_key) GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, s.cohort_size, a.active_customers,
       {pct('a.active_customers', 's.cohort_size')} AS retention_pct
FROM a JOIN s USING (cohort_month)"""

SEGMENT_MIGRATION = "WITH " + UNIFIED + f""",
l AS (SELECT * FROM unified WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
years AS (SELECT range AS y FROM range((SELECT min(year(order_date)) FROM l),
                                       (SELECT max(year(order_date)) FROM l) + 1)),
snap AS (
    SELECT y, customer_key, COUNT(order_number) AS total_orders,
           CAST(SUM(total_sales) AS DECIMAL(38,2)) AS lifetime_value,
           CAST(datediff('day', MAX(order_date), make_date(CAST(y AS BIGINT), 12, 31)) AS INTEGER) AS days_since_last_purchase
    FROM years JOIN l ON l.order_date <= make_date(CAST(y AS BIGINT), 12, 31)
    GROUP BY y, customer_key
),
sc AS (
    SELECT *, recency_score + frequency_score + monetary_score AS rfm_score FROM (
        SELECT *, {_score_le('days_since_last_purchase', (30, 90, 180, 365))} AS recency_score,
                  {_score_ge('total_orders', (20, 10, 5, 2))} AS frequency_score,
                  {_score_ge('lifetime_value', (10000, 5000, 1000, 100))} AS monetary_score
        FROM snap)
),
seg AS (SELECT y, customer_key, {SEGMENT} AS customer_segment FROM sc)
SELECT CAST(cur.y AS INTEGER) AS year, prev.customer_segment AS from_segment,
       cur.customer_segment AS to_segment, COUNT(*) AS customers
FROM seg cur LEFT JOIN seg prev ON prev.customer_key = cur.customer_key AND prev.y = cur.y - 1
WHERE cur.y > (SELECT min(y) FROM years)
GROUP BY 1, 2, 3"""

_DIMS = (("dimcustomertable", "CustomerKey"), ("dimdatetable", "DateKey"),
         ("dimregiontable", "GeographyKey"), ("dimproducttable", "ProductKey"),
         ("dimproductsubcategorytable", "ProductSubcategoryKey"),
         ("dimproductcategorytable", "ProductCategoryKey"))

_KEYS_BY_TABLE = (("factsalestable", "ProductKey, OrderDateKey, CustomerKey, OrderNumber"),) + _DIMS

DUPLICATE_REPORT = " UNION ALL ".join(
    f"""SELECT table_name, total_rows, distinct_keys, total_rows - distinct_keys AS duplicates
        FROM (SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS total_rows,
                     (SELECT COUNT(*) FROM (SELECT DISTINCT {k} FROM {t})) AS distinct_keys)"""
    for t, k in _KEYS_BY_TABLE
)

_COLUMNS = {
    "factsalestable": ("ProductKey", "OrderDateKey", "CustomerKey", "OrderNumber", "OrderQuantity",
                       "List_Price", "Product_Cost", "Gender"),
    "dimcustomertable": ("CustomerKey", "GeographyKey", "CustomerName", "Gender", "MaritalStatus"),
    "dimdatetable": ("DateKey", "FullDateAlternateKey", "CalendarYear", "EnglishMonthName"),
    "dimregiontable": ("GeographyKey", "City", "Region", "Country"),
    "dimproducttable": ("ProductKey", "ProductSubcategoryKey", "Product_Name", "Color", "StandardCost",
                        "ListPrice"),
    "dimproductsubcategorytable": ("ProductSubcategoryKey", "ProductCategoryKey", "ProductSubcategoryName"),
    "dimproductcategorytable": ("ProductCategoryKey", "ProductCategoryName"),
}

NULL_PROFILE = "WITH " + FACT_DEDUP + " SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) - COUNT({c}) AS null_count,
       (CAST(COUNT(*) - COUNT({c}) AS DOUBLE) / COUNT(*)) * 100 AS null_pct
       FROM {'fact_dedup' if t == 'factsalestable' else t}"""
    for t, cols in _COLUMNS.items() for c in cols
) + ") WHERE null_count > 0"

_CHECKS = (
    ("fact_product", "fact_dedup", "ProductKey", "dimproducttable", "ProductKey"),
    ("fact_customer", "fact_dedup", "CustomerKey", "dimcustomertable", "CustomerKey"),
    ("fact_date", "fact_dedup", "OrderDateKey", "dimdatetable", "DateKey"),
    ("customer_geography", "dimcustomertable", "GeographyKey", "dimregiontable", "GeographyKey"),
    ("product_subcategory", "dimproducttable", "ProductSubcategoryKey", "dimproductsubcategorytable",
     "ProductSubcategoryKey"),
)

_ORPHAN_VALUES = " UNION ALL ".join(
    f"""SELECT '{name}' AS check_name, CAST(c.{cc} AS BIGINT) AS key_value, COUNT(*) AS child_rows
        FROM {child} c WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pc} = c.{cc})
        GROUP BY c.{cc}"""
    for name, child, cc, parent, pc in _CHECKS
)

ORPHAN_KEY_VALUES = "WITH " + FACT_DEDUP + " " + _ORPHAN_VALUES

ORPHAN_REPORT = "WITH " + FACT_DEDUP + f""", v AS ({_ORPHAN_VALUES}),
names AS (SELECT * FROM (VALUES ('fact_product'), ('fact_customer'), ('fact_date'),
                               ('customer_geography'), ('product_subcategory')) AS t(check_name))
SELECT n.check_name, COUNT(v.check_name) AS orphan_keys
FROM names n LEFT JOIN v ON n.check_name = v.check_name GROUP BY n.check_name"""

RANGE_REPORT = "WITH " + FACT_DEDUP + """
SELECT COUNT(*) FILTER (WHERE OrderQuantity < 0) AS negative_quantity,
       COUNT(*) FILTER (WHERE List_Price < 0) AS negative_list_price,
       COUNT(*) FILTER (WHERE Product_Cost < 0) AS negative_product_cost
FROM fact_dedup"""

QUALITY_VERDICT = "WITH " + FACT_DEDUP + f""", v AS ({_ORPHAN_VALUES})
SELECT (SELECT COUNT(*) FROM v) = 0 AS referential_integrity_ok,
       (SELECT COUNT(*) FROM fact_dedup WHERE OrderQuantity < 0 OR List_Price < 0 OR Product_Cost < 0) = 0
           AS ranges_ok"""

DUPLICATE_DIMENSION_KEYS = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST(c.k AS BIGINT) AS key_value, c.copies, v.versions
        FROM (SELECT {k} AS k, COUNT(*) AS copies FROM {t} GROUP BY {k} HAVING COUNT(*) > 1) c
        JOIN (SELECT {k} AS k, COUNT(*) AS versions FROM (SELECT DISTINCT * FROM {t}) GROUP BY {k}) v
          ON c.k IS NOT DISTINCT FROM v.k"""
    for t, k in _DIMS
)

INVALID_SALES_LINES = "WITH " + FACT_DEDUP + """,
f AS (
    SELECT ProductKey, OrderDateKey, CustomerKey, OrderNumber,
        (ProductKey IS NULL OR OrderDateKey IS NULL OR CustomerKey IS NULL OR OrderNumber IS NULL) AS missing_key,
        (ProductKey IS NOT NULL AND ProductKey NOT IN (SELECT ProductKey FROM dimproducttable WHERE ProductKey IS NOT NULL)) AS orphan_product,
        (CustomerKey IS NOT NULL AND CustomerKey NOT IN (SELECT CustomerKey FROM dimcustomertable WHERE CustomerKey IS NOT NULL)) AS orphan_customer,
        (OrderDateKey IS NOT NULL AND OrderDateKey NOT IN (SELECT DateKey FROM dimdatetable WHERE DateKey IS NOT NULL)) AS orphan_date,
        coalesce(OrderQuantity < 0, false) AS negative_quantity,
        coalesce(List_Price < 0, false) AS negative_price,
        coalesce(Product_Cost < 0, false) AS negative_cost
    FROM fact_dedup
)
SELECT * FROM f
WHERE missing_key OR orphan_product OR orphan_customer OR orphan_date OR negative_quantity
      OR negative_price OR negative_cost"""

# Streams: the final state equals the batch result over all rows.
STREAM_DEDUPLICATE_SALES = DEDUPLICATE_SALES

STREAM_DAILY_REVENUE = "WITH " + UNIFIED + """
SELECT order_date,
       CAST(coalesce(SUM(total_sales), 0) AS DECIMAL(38,2)) AS daily_revenue,
       CAST(coalesce(SUM(gross_profit), 0) AS DECIMAL(38,2)) AS daily_profit,
       CAST(coalesce(SUM(order_quantity), 0) AS BIGINT) AS quantity_sold,
       COUNT(DISTINCT order_number) AS number_of_orders,
       COUNT(DISTINCT customer_key) AS number_of_customers
FROM unified GROUP BY order_date"""

STREAM_CUSTOMER_METRICS = "WITH " + UNIFIED + customer_ctes() + """
SELECT customer_key, total_orders, lifetime_value, first_purchase_date, last_purchase_date,
       days_since_last_purchase, customer_segment
FROM customer_segmented"""

STREAM_QUALITY_COUNTS = "WITH " + FACT_DEDUP + f""", v AS ({_ORPHAN_VALUES})
SELECT (SELECT COUNT(*) FROM factsalestable) AS rows_read,
       (SELECT COUNT(*) FROM factsalestable) - (SELECT COUNT(*) FROM fact_dedup) AS duplicate_rows,
       (SELECT COUNT(*) FROM fact_dedup WHERE OrderQuantity < 0) AS negative_quantity,
       (SELECT COUNT(*) FROM fact_dedup WHERE List_Price < 0) AS negative_list_price,
       (SELECT COUNT(*) FROM fact_dedup WHERE Product_Cost < 0) AS negative_product_cost,
       (SELECT COUNT(*) FROM v WHERE check_name = 'fact_product') AS orphan_product_keys,
       (SELECT COUNT(*) FROM v WHERE check_name = 'fact_customer') AS orphan_customer_keys,
       (SELECT COUNT(*) FROM v WHERE check_name = 'fact_date') AS orphan_date_keys"""

# Stored layers: row counts of every table and view.
_BRONZE = [(t, f"(SELECT COUNT(*) FROM {t})") for t in _COLUMNS]
_SILVER = [("fact_sales_unified", "(SELECT COUNT(*) FROM unified)"),
           ("fact_sales_enriched", "(SELECT COUNT(*) FROM enriched)"),
           ("dim_customer", "(SELECT COUNT(*) FROM dimcustomertable)"),
           ("dim_date", "(SELECT COUNT(*) FROM dimdatetable)"),
           ("dim_region", "(SELECT COUNT(*) FROM dimregiontable)"),
           ("dim_product", "(SELECT COUNT(*) FROM dimproducttable)"),
           ("dim_product_subcategory", "(SELECT COUNT(*) FROM dimproductsubcategorytable)"),
           ("dim_product_category", "(SELECT COUNT(*) FROM dimproductcategorytable)")]
_GOLD = [("customer_summary", "(SELECT COUNT(*) FROM customer_summary)"),
         ("product_performance_summary", "(SELECT COUNT(*) FROM product_summary)"),
         ("monthly_sales_summary", "(SELECT COUNT(*) FROM monthly_summary)"),
         ("regional_performance_summary", "(SELECT COUNT(*) FROM regional_summary)")]
_VIEWS = [("vw_product_performance", "(SELECT COUNT(*) FROM product_summary)"),
          ("vw_customer_behavior", "(SELECT COUNT(*) FROM customer_summary)"),
          ("vw_daily_analytics", "(SELECT COUNT(*) FROM (SELECT DISTINCT order_date FROM enriched))"),
          ("vw_region_analytics", "(SELECT COUNT(*) FROM (SELECT DISTINCT country, region, city FROM enriched))"),
          ("vw_customer_product_breakdown",
           "(SELECT COUNT(*) FROM (SELECT DISTINCT customer_key, product_key FROM enriched))")]


def _rows(section, layer, name_column, with_layer=True):
    prefix = f"'{layer}' AS layer, " if with_layer else ""
    return [
        f"SELECT {prefix}'{name}' AS {name_column}, CAST({expr} AS BIGINT) AS row_count"
        for name, expr in section
    ]


BUILD_MARTS = WM + " " + " UNION ALL ".join(_rows(_GOLD, "gold", "table_name", with_layer=False))
PUBLISH_VIEWS = WM + " " + " UNION ALL ".join(_rows(_VIEWS, "views", "view_name", with_layer=False))
ROW_COUNTS = WM + " " + " UNION ALL ".join(
    _rows(_BRONZE, "bronze", "table_name") + _rows(_SILVER, "silver", "table_name") + _rows(_GOLD, "gold", "table_name"))
LAYERED_REFRESH = WM + " " + " UNION ALL ".join(
    _rows(_BRONZE, "bronze", "name") + _rows(_SILVER, "silver", "name") + _rows(_GOLD, "gold", "name")
    + _rows(_VIEWS, "views", "name"))

REVENUE_CHANGE_DRIVERS = "WITH " + UNIFIED + """,
figures AS (
    SELECT product_category AS cat, order_year AS y, product_key AS p,
           COALESCE(SUM(order_quantity), 0) AS units, COALESCE(SUM(total_sales), 0) AS revenue
    FROM unified WHERE order_year IS NOT NULL GROUP BY ALL
),
years AS (SELECT cat, y, lag(y) OVER (PARTITION BY cat ORDER BY y) AS before FROM (SELECT DISTINCT cat, y FROM figures)),
now AS (SELECT f.*, before FROM figures f JOIN years n ON f.cat IS NOT DISTINCT FROM n.cat AND f.y = n.y),
old AS (SELECT f.cat, n.y, f.p, f.units, f.revenue FROM figures f JOIN years n ON f.cat IS NOT DISTINCT FROM n.cat AND f.y = n.before),
pairs AS (
    SELECT COALESCE(n.cat, o.cat) AS cat, COALESCE(n.y, o.y) AS y, COALESCE(n.revenue, 0) AS revenue, COALESCE(o.revenue, 0) AS old_revenue,
           n.units, o.units AS old_units, COALESCE(n.units > 0 AND o.units > 0, false) AS comparable
    FROM now n FULL JOIN old o ON n.cat IS NOT DISTINCT FROM o.cat AND n.y = o.y AND n.p IS NOT DISTINCT FROM o.p
),
sums AS (
    SELECT cat, y, SUM(revenue - old_revenue) AS change,
           COALESCE(SUM((units - old_units) * CAST(old_revenue AS DOUBLE) / old_units) FILTER (comparable), 0) AS volume,
           COALESCE(SUM(revenue - units * CAST(old_revenue AS DOUBLE) / old_units) FILTER (comparable), 0) AS price,
           COALESCE(SUM(revenue - old_revenue) FILTER (NOT comparable), 0) AS range
    FROM pairs GROUP BY ALL
)
SELECT s.cat AS product_category, s.y AS order_year, CASE WHEN before IS NOT NULL THEN change END AS revenue_change,
       CASE WHEN before IS NOT NULL THEN round(volume, 2) END AS volume_effect, CASE WHEN before IS NOT NULL THEN round(price, 2) END AS price_effect,
       CASE WHEN before IS NOT NULL THEN range END AS range_effect
FROM sums s JOIN years n ON s.cat IS NOT DISTINCT FROM n.cat AND s.y = n.y"""

PRICE_ELASTICITY_BY_CATEGORY = "WITH " + UNIFIED + """,
figures AS (
    SELECT product_category AS cat, date_trunc('month', order_date)::DATE AS m, product_key AS p, SUM(order_quantity) AS units,
           CAST(SUM(list_price) AS DOUBLE) / NULLIF(COUNT(list_price), 0) AS price
    FROM unified WHERE order_date IS NOT NULL GROUP BY ALL
),
months AS (SELECT cat, m, lag(m) OVER (PARTITION BY cat ORDER BY m) AS before FROM (SELECT DISTINCT cat, m FROM figures)),
pairs AS (
    SELECT t.cat, t.m, n.units, n.price, o.units AS old_units, o.price AS old_price
    FROM months t LEFT JOIN figures n ON n.cat IS NOT DISTINCT FROM t.cat AND n.m = t.m AND n.units > 0 AND n.price > 0
    LEFT JOIN figures o ON o.cat IS NOT DISTINCT FROM t.cat AND o.m = t.before AND o.p = n.p AND o.units > 0 AND o.price > 0
),
sums AS (
    SELECT cat, m, COUNT(old_units) AS compared, SUM(units) FILTER (old_units IS NOT NULL) AS units, SUM(old_units) AS old_units,
           SUM(old_units * price) / SUM(old_units * old_price) - 1 AS price_change
    FROM pairs GROUP BY ALL
)
SELECT cat AS product_category, m AS month, compared AS compared_products, """ + pct("units - old_units", "old_units") + """ AS units_change_pct,
       round(price_change * 100, 2) AS price_change_pct,
       CASE WHEN round(price_change * 100, 2) <> 0 THEN round((units / old_units - 1) / price_change, 2) END AS elasticity
FROM sums"""

_STAGES = [("raw", "factsalestable", "OrderQuantity * List_Price", "OrderQuantity * List_Price - OrderQuantity * Product_Cost", "NULL"),
           ("deduplicated", "fact_dedup", "OrderQuantity * List_Price", "OrderQuantity * List_Price - OrderQuantity * Product_Cost", "'raw'"),
           ("unified", "unified", "total_sales", "gross_profit", "'deduplicated'"), ("enriched", "enriched", "total_sales", "gross_profit", "'unified'"),
           ("customer_summary", "customer_summary", "lifetime_revenue", "lifetime_profit", "'enriched'"),
           ("product_performance_summary", "product_summary", "total_revenue", "total_profit", "'enriched'"),
           ("monthly_sales_summary", "monthly_summary", "monthly_revenue", "monthly_profit", "'enriched'"),
           ("regional_performance_summary", "regional_summary", "regional_revenue", "regional_profit", "'enriched'")]
REVENUE_RECONCILIATION = WM + ", stages AS (" + " UNION ALL ".join(
    f"SELECT '{stage}' AS stage, COUNT(*) AS row_count, CAST(SUM({revenue}) AS DECIMAL(38,2)) AS revenue, "
    f"CAST(SUM({profit}) AS DECIMAL(38,2)) AS profit, {source} AS source FROM {table}"
    for stage, table, revenue, profit, source in _STAGES) + """)
SELECT s.stage, s.row_count, s.revenue, s.profit, s.revenue - b.revenue AS revenue_change
FROM stages s LEFT JOIN stages b ON b.stage = s.source"""

SALES_CUBE = W + f""",
cube AS (
    SELECT CASE WHEN GROUPING(country) = 1 THEN 0 WHEN GROUPING(region) = 1 THEN 1 WHEN GROUPING(city) = 1 THEN 2 ELSE 3 END AS location_level,
           CASE WHEN GROUPING(product_category) = 1 THEN 0 WHEN GROUPING(product_subcategory) = 1 THEN 1 ELSE 2 END AS product_level,
           CASE WHEN GROUPING(order_year) = 1 THEN 0 WHEN GROUPING(month_num) = 1 THEN 1 ELSE 2 END AS time_level,
           country, region, city, product_category, product_subcategory, order_year, month_num,
           CAST(COALESCE(SUM(total_sales), 0) AS DECIMAL(38,2)) AS total_revenue,
           CAST(COALESCE(SUM(gross_profit), 0) AS DECIMAL(38,2)) AS total_profit,
           CAST(COALESCE(SUM(order_quantity), 0) AS BIGINT) AS quantity_sold,
           COUNT(DISTINCT order_number) AS number_of_orders, COUNT(DISTINCT customer_key) AS number_of_customers
    FROM enriched
    GROUP BY ROLLUP (country, region, city), ROLLUP (product_category, product_subcategory), ROLLUP (order_year, month_num))
SELECT *, {pct('total_profit', 'total_revenue')} AS profit_margin_pct FROM cube WHERE EXISTS (SELECT 1 FROM enriched)"""

CUSTOMER_MONTH_HISTORY = "WITH " + UNIFIED + f""",
l AS (SELECT * FROM unified WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
latest AS (SELECT max(order_date) AS day FROM l),
ends AS (SELECT DISTINCT last_day(FullDateAlternateKey::DATE) AS month_end FROM dimdatetable
         UNION SELECT last_day(CAST(range AS DATE)) FROM range((SELECT min(order_date) FROM l)::TIMESTAMP, (SELECT day FROM latest)::TIMESTAMP, INTERVAL 1 DAY)),
snap AS (
    SELECT customer_key, month_end, COUNT(order_number) AS total_orders, CAST(SUM(total_sales) AS DECIMAL(38,2)) AS lifetime_value,
           CAST(datediff('day', MAX(order_date), month_end) AS INTEGER) AS days_since_last_purchase,
           COUNT(order_number) FILTER (order_date > month_end - 90) AS recent_orders,
           CASE WHEN COUNT(*) FILTER (order_date > month_end - 90) = 0 THEN 0
                ELSE SUM(total_sales) FILTER (order_date > month_end - 90) END AS recent_revenue
    FROM ends JOIN l ON order_date <= month_end
    WHERE month_end <= (SELECT day FROM latest)
    GROUP BY customer_key, month_end
),
sc AS (
    SELECT *, recency_score + frequency_score + monetary_score AS rfm_score FROM (
        SELECT *, {_score_le('days_since_last_purchase', (30, 90, 180, 365))} AS recency_score,
                  {_score_ge('total_orders', (20, 10, 5, 2))} AS frequency_score,
                  {_score_ge('lifetime_value', (10000, 5000, 1000, 100))} AS monetary_score
        FROM snap)
)
SELECT customer_key, month_end, total_orders, lifetime_value, days_since_last_purchase, {SEGMENT} AS customer_segment,
       recent_orders, CAST(recent_revenue AS DECIMAL(38,2)) AS recent_revenue,
       CASE WHEN month_end + 90 <= (SELECT day FROM latest) THEN EXISTS (
           SELECT 1 FROM l WHERE l.customer_key = sc.customer_key AND l.order_date > sc.month_end AND l.order_date <= sc.month_end + 90) END AS buys_again
FROM sc"""

QUARANTINE_TABLE_REFRESH = f"SELECT COUNT(*) AS row_count FROM ({INVALID_SALES_LINES})"
CLEAN_STORED_LAYERS = f"SELECT *, row_count AS stored_rows FROM ({ROW_COUNTS})"
