"""Reports over the curated sales history: gold views, dashboards, KPIs and analyses.

Each job takes a Spark session and the folder holding `curated_sales.parquet`,
reads it with its declared schema and returns the report as a lazy DataFrame.
The report logic itself lives in `feira.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.operators import dashboards as dash
from feira.operators import forecast, gold
from feira.operators import insights as ins
from feira.sources.tables import read_curated_sales


def gold_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales summary by store, channel and category."""
    c = read_curated_sales(spark, data_dir)
    return gold.sales_summary(c)


def gold_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly product summary with loss, volume and promotion split."""
    c = read_curated_sales(spark, data_dir)
    return gold.product_summary(c)


def gold_channel_client_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly channel, customer type and neighbourhood view."""
    c = read_curated_sales(spark, data_dir)
    return gold.channel_client_summary(c)


def gold_supplier_loss_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly supplier and category loss view."""
    c = read_curated_sales(spark, data_dir)
    return gold.supplier_loss_summary(c)


def exec_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per year and month."""
    c = read_curated_sales(spark, data_dir)
    return dash.monthly_revenue(c)


def exec_monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total profit per year and month."""
    c = read_curated_sales(spark, data_dir)
    return dash.monthly_profit(c)


def exec_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cost of goods per year and month."""
    c = read_curated_sales(spark, data_dir)
    return dash.monthly_cost(c)


def exec_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per category."""
    c = read_curated_sales(spark, data_dir)
    return dash.revenue_by_category(c)


def exec_profit_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total profit per sales channel."""
    c = read_curated_sales(spark, data_dir)
    return dash.profit_by_channel(c)


def exec_volume_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity sold and sale count per category."""
    c = read_curated_sales(spark, data_dir)
    return dash.volume_by_category(c)


def product_top_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most profitable products."""
    c = read_curated_sales(spark, data_dir)
    return dash.top_products(c, "lucro_total", descending=True)


def product_bottom_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten least profitable products."""
    c = read_curated_sales(spark, data_dir)
    return dash.top_products(c, "lucro_total", descending=False)


def product_top_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest mean margin."""
    c = read_curated_sales(spark, data_dir)
    return dash.top_products(c, "margem_media", descending=True)


def product_bottom_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the lowest mean margin."""
    c = read_curated_sales(spark, data_dir)
    return dash.top_products(c, "margem_media", descending=False)


def product_quantity_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity sold per product, largest first."""
    c = read_curated_sales(spark, data_dir)
    return dash.quantity_by_product(c)


def channel_profit_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly profit per channel."""
    c = read_curated_sales(spark, data_dir)
    return dash.channel_profit_over_time(c)


def neighborhood_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per delivery neighbourhood."""
    c = read_curated_sales(spark, data_dir)
    return dash.neighborhood_profit(c)


def neighborhood_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per delivery neighbourhood."""
    c = read_curated_sales(spark, data_dir)
    return dash.neighborhood_revenue(c)


def customer_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per customer profile (customer type and neighbourhood)."""
    c = read_curated_sales(spark, data_dir)
    return dash.customer_profit(c)


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per sales channel."""
    c = read_curated_sales(spark, data_dir)
    return dash.channel_revenue(c)


def channel_average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average sale value per channel."""
    c = read_curated_sales(spark, data_dir)
    return dash.channel_average_ticket(c)


def channel_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and revenue-weighted margin per channel."""
    c = read_curated_sales(spark, data_dir)
    return dash.channel_margin(c)


def customer_type_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per customer type."""
    c = read_curated_sales(spark, data_dir)
    return dash.customer_type_profit(c)


def loss_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and spoilage cost per supplier."""
    c = read_curated_sales(spark, data_dir)
    return dash.loss_by_supplier(c)


def loss_ratio_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss as a share of revenue per supplier."""
    c = read_curated_sales(spark, data_dir)
    return dash.loss_ratio_by_supplier(c)


def loss_vs_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss beside revenue per category."""
    c = read_curated_sales(spark, data_dir)
    return dash.loss_vs_revenue_by_category(c)


def loss_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and spoilage cost per product."""
    c = read_curated_sales(spark, data_dir)
    return dash.loss_by_product(c)


def loss_by_category_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss per category and supplier, long form."""
    c = read_curated_sales(spark, data_dir)
    return dash.loss_by_category_supplier(c)


def loss_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss and spoilage cost per year and month."""
    c = read_curated_sales(spark, data_dir)
    return dash.loss_by_month(c)


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline KPI row."""
    c = read_curated_sales(spark, data_dir)
    return dash.kpi_overview(c)


def kpi_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue growth."""
    c = read_curated_sales(spark, data_dir)
    return dash.monthly_growth(c)


def sales_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue seasonality per calendar month."""
    c = read_curated_sales(spark, data_dir)
    return dash.sales_seasonality(c)


def loss_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss seasonality per calendar month."""
    c = read_curated_sales(spark, data_dir)
    return dash.loss_seasonality(c)


def product_volume_profit_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-versus-profit quadrant of each product."""
    c = read_curated_sales(spark, data_dir)
    return dash.volume_profit_quadrant(c)


def promo_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promoted against non-promoted sales."""
    c = read_curated_sales(spark, data_dir)
    return dash.promo_impact(c)


def monthly_cost_profit_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost, loss and profit as shares of monthly revenue."""
    c = read_curated_sales(spark, data_dir)
    return dash.monthly_cost_profit_balance(c)


def approx_distinct_products_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products per store and month."""
    c = read_curated_sales(spark, data_dir)
    return ins.approx_distinct_products(c)


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate revenue quantiles per category."""
    c = read_curated_sales(spark, data_dir)
    return ins.approx_sale_value_quantiles(c)


def revenue_trend_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line monthly revenue trend per store."""
    c = read_curated_sales(spark, data_dir)
    return ins.revenue_trend_by_store(c)


def store_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly store scorecard with growth and rank."""
    c = read_curated_sales(spark, data_dir)
    return ins.store_monthly_scorecard(c)


def supplier_loss_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers ranked by loss."""
    c = read_curated_sales(spark, data_dir)
    return ins.supplier_loss_ranking(c)


def promo_impact_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion impact within each category."""
    c = read_curated_sales(spark, data_dir)
    return ins.promo_impact_by_category(c)


def channel_revenue_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of monthly revenue."""
    c = read_curated_sales(spark, data_dir)
    return ins.channel_revenue_share_by_month(c)


def product_abc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC classes of products by revenue."""
    c = read_curated_sales(spark, data_dir)
    return ins.product_abc_curve(c)


def store_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-selling products of each store."""
    c = read_curated_sales(spark, data_dir)
    return ins.store_top_products(c)


def resolve_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of spelling variants of the descriptive columns, with a canonical spelling each."""
    from feira.operators.variants import resolve_name_variants as resolve

    return resolve(read_curated_sales(spark, data_dir))


def payment_method_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, revenue, ticket and revenue share per payment method."""
    return ins.payment_method_summary(read_curated_sales(spark, data_dir))


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and revenue per store and weekday, with revenue per selling day."""
    return ins.weekday_sales_profile(read_curated_sales(spark, data_dir))


def supplier_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly quantity-weighted unit cost per supplier and product, with its monthly change."""
    return ins.supplier_cost_trend(read_curated_sales(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and actual quantity of each product for the last 28 days of the history."""
    return forecast.product_demand(read_curated_sales(spark, data_dir))
