"""The columns and types every job returns: part of the library's API."""

from __future__ import annotations

import pytest

from shoplake.__main__ import available_jobs

EXPECTED = {
    "category_rollup_revenue": "category_id:bigint,own_revenue:decimal(38,2),subtree_revenue:decimal(38,2)",
    "category_tree_paths": "category_id:bigint,root_id:bigint,depth:int,path:string,broken:boolean",
    "cdc_change_counts_window": "table_name:string,op:string,window_start:timestamp_ntz,changes:bigint",
    "cdc_decode": "topic:string,partition:int,offset:bigint,table_name:string,op:string,lsn:bigint,ts_ms:bigint,key_id:string",
    "cdc_loyalty_apply": "customer_id:string,points:int,last_updated:timestamp_ntz",
    "cdc_loyalty_upsert_snapshot": "customer_id:string,points:int,last_updated:timestamp_ntz",
    "cdc_orders_apply": "order_id:string,customer_id:string,created_time:timestamp_ntz,updated_time:timestamp_ntz,total_price:decimal(15,2),quantity:int,payment_status:string,order_status:string",
    "cdc_orders_upsert_snapshot": "order_id:string,customer_id:string,created_time:timestamp_ntz,updated_time:timestamp_ntz,total_price:decimal(15,2),quantity:int,payment_status:string,order_status:string",
    "cdc_quarantine": "topic:string,partition:int,offset:bigint,key:string,value:string",
    "cdc_stream_ingest": "topic:string,partition:int,offset:bigint,key:string,value:string,kafka_ts:timestamp_ntz",
    "check_foreign_key": "relation:string,missing_value:string,child_rows:bigint",
    "check_not_null": "table_name:string,column_name:string,null_rows:bigint",
    "check_primary_key": "table_name:string,key_value:string,rows:bigint,distinct_rows:bigint",
    "check_types": "table_name:string,row_key:string,column_name:string,value:string,reason:string",
    "clean_duplicates": "order_id:string,customer_id:string,created_time:timestamp_ntz,updated_time:timestamp_ntz,total_price:decimal(15,2),quantity:int,payment_status:string,order_status:string",
    "clean_invalid": "order_detail_id:bigint,order_id:string,product_id:string,quantity:int,price:decimal(10,2),created_time:timestamp_ntz,updated_time:timestamp_ntz,reasons:array<string>",
    "clean_nulls": "customer_id:string,customer_name:string,customer_email:string,is_member:boolean,customer_phone:string,created_time:timestamp_ntz,address:string,customer_status:string,location:string,missing:array<string>",
    "customer_cohort_retention": "cohort_month:string,month_offset:int,active_customers:bigint,cohort_size:bigint,retention:double",
    "customer_order_summary": "customer_id:string,orders:bigint,units:bigint,revenue:decimal(38,2),first_day:date,last_day:date",
    "daily_buyers_approx": "day:date,lines:bigint,buyers_estimate:double",
    "daily_revenue_running": "day:date,revenue:decimal(38,2),running_revenue:decimal(38,2),avg_7d:decimal(38,2)",
    "dim_category": "category_key:bigint,category_name:string,parent_category_id:bigint",
    "dim_customer": "customer_key:string,customer_name:string,customer_email:string,customer_phone:string,is_member:boolean,customer_status:string,loyalty_points:int",
    "dim_date": "date_key:string,full_date:date,day:tinyint,month:tinyint,quarter:tinyint,year:smallint,day_of_week:string,is_weekend:tinyint",
    "dim_location": "location_key:string,country:string,city:string,district:string",
    "dim_products": "product_key:string,product_name:string,brand:string,current_price:decimal(10,2),cost:decimal(10,2),stock_quantity:int",
    "dim_shipments": "shipment_key:bigint,carrier:string,status:string",
    "dim_vendors": "vendor_key:string,name:string,email:string,representative_phone:string,type:string,expense:decimal(15,2),revenue:decimal(15,2)",
    "fact_orders": "order_id:string,order_detail_id:bigint,time_id:string,location_id:string,customer_id:string,product_id:string,category_id:bigint,shipment_id:bigint,quantity:int,price:decimal(10,2),cost_price:decimal(10,2),order_status:string,payment_status:string",
    "fact_orders_incremental": "order_id:string,order_detail_id:bigint,time_id:string,location_id:string,customer_id:string,product_id:string,category_id:bigint,shipment_id:bigint,quantity:int,price:decimal(10,2),cost_price:decimal(10,2),order_status:string,payment_status:string",
    "late_order_lines": "order_detail_id:bigint,order_id:string,line_day:date,order_day:date,days_late:int",
    "load_all_or_nothing": "batch_rows:bigint,invalid_rows:bigint,loaded:boolean",
    "load_dim_category": "category_key:string,category_name:string,parent_category_id:string",
    "load_dim_customer": "customer_key:string,customer_phone:string,customer_email:string,customer_name:string,is_member:tinyint,customer_status:string,loyalty_points:bigint",
    "load_dim_date": "date_key:string,full_date:date,day:tinyint,month:tinyint,quarter:tinyint,year:smallint,day_of_week:string,is_weekend:tinyint",
    "load_dim_location": "location_key:string,country:string,city:string,district:string",
    "load_dim_products": "product_key:string,product_name:string,brand:string,cost:decimal(10,2),current_price:decimal(10,2),stock_quantity:bigint",
    "load_dim_shipments": "shipment_key:string,carrier:string,status:string",
    "load_dim_vendors": "vendor_key:string,name:string,email:string,representative_phone:string,type:string,expense:decimal(15,2),revenue:decimal(15,2)",
    "load_fact_orders": "order_id:string,order_detail_id:string,time_id:string,customer_id:string,location_id:string,product_id:string,category_id:string,shipment_id:string,quantity:bigint,price:decimal(10,2),cost_price:decimal(10,2),order_status:string,payment_status:string",
    "location_key_collisions": "location_key:string,locations:array<string>",
    "monthly_revenue_forecast": "parent_category_id:bigint,parent_category_name:string,month:string,horizon:int,forecast_revenue:decimal(38,2),history_months:bigint,method:string",
    "order_total_reconciliation": "order_id:string,total_price:decimal(15,2),line_amount:decimal(38,2),quantity:int,line_units:bigint,line_count:bigint",
    "order_value_quantiles_approx": "month:string,orders:bigint,p50:decimal(38,2),p90:decimal(38,2)",
    "processed_categories": "category_id:bigint,category_name:string,parent_category_id:bigint,created_time:timestamp_ntz,updated_time:timestamp_ntz",
    "processed_customer_support": "ticket_id:string,customer_id:string,order_id:string,issue_type:string,description:string,created_time:bigint",
    "processed_customers": "customer_id:string,customer_name:string,customer_email:string,is_member:boolean,customer_phone:string,created_time:timestamp_ntz,address:string,customer_status:string,location:string",
    "processed_layer": "table_name:string,input_rows:bigint,kept_rows:bigint,set_aside_rows:bigint",
    "processed_loyalty_program": "customer_id:string,points:int,last_updated:timestamp_ntz",
    "processed_order_details": "order_detail_id:bigint,order_id:string,product_id:string,quantity:int,price:decimal(10,2),created_time:timestamp_ntz,updated_time:timestamp_ntz,date_folder:string",
    "processed_orders": "order_id:string,customer_id:string,created_time:timestamp_ntz,updated_time:timestamp_ntz,total_price:decimal(15,2),quantity:int,payment_status:string,order_status:string,date_folder:string",
    "processed_product_review": "review_id:string,customer_id:string,product_id:string,rating:string,review_text:string,created_time:bigint",
    "processed_products": "product_id:string,product_name:string,category_id:bigint,description:string,brand:string,cost_price:decimal(10,2),price:decimal(10,2),stock_quantity:int,created_time:timestamp_ntz,updated_time:timestamp_ntz",
    "processed_shipments": "shipment_id:bigint,order_id:string,carrier:string,status:string,estimated_delivery:date",
    "processed_vendors": "vendor_id:string,name:string,email:string,representative_phone:string,address:string,created_at:timestamp_ntz,type:string,expense:decimal(15,2),revenue:decimal(15,2)",
    "publish_reports": "report:string,rows:bigint",
    "raw_categories": "category_id:bigint,category_name:string,parent_category_id:bigint,created_time:timestamp_ntz,updated_time:timestamp_ntz",
    "raw_coupon": "coupon_id:string,discount_percentage:int,type:string,expired_time:date,is_active:boolean",
    "raw_customer_coupons": "customer_id:string,coupon_id:string,used:boolean",
    "coupon_usage_summary": "type:string,holders:bigint,users:bigint",
    "raw_customer_support": "ticket_id:string,customer_id:string,order_id:string,issue_type:string,description:string,created_time:bigint",
    "raw_customers": "customer_id:string,customer_name:string,customer_email:string,is_member:boolean,customer_phone:string,created_time:timestamp_ntz,address:string,customer_status:string,location:string",
    "raw_loyalty_program": "customer_id:string,points:int,last_updated:timestamp_ntz",
    "raw_order_details": "order_detail_id:bigint,order_id:string,product_id:string,quantity:int,price:decimal(10,2),created_time:timestamp_ntz,updated_time:timestamp_ntz,date_folder:string",
    "raw_orders": "order_id:string,customer_id:string,created_time:timestamp_ntz,updated_time:timestamp_ntz,total_price:decimal(15,2),quantity:int,payment_status:string,order_status:string,date_folder:string",
    "raw_product_review": "review_id:string,customer_id:string,product_id:string,rating:string,review_text:string,created_time:bigint",
    "raw_products": "product_id:string,product_name:string,category_id:bigint,description:string,brand:string,cost_price:decimal(10,2),price:decimal(10,2),stock_quantity:int,created_time:timestamp_ntz,updated_time:timestamp_ntz",
    "raw_shipments": "shipment_id:bigint,order_id:string,carrier:string,status:string,estimated_delivery:date",
    "raw_vendors": "vendor_id:string,name:string,email:string,representative_phone:string,address:string,created_at:timestamp_ntz,type:string,expense:decimal(15,2),revenue:decimal(15,2)",
    "rejects_summary": "table_name:string,reason:string,rows:bigint",
    "report_customer": "is_member:boolean,customer_status:string,buyers:bigint,orders:bigint,revenue:decimal(38,2),mean_order_value:decimal(38,2)",
    "report_finance": "year:int,month:int,parent_category_id:bigint,parent_category_name:string,revenue:decimal(38,2),cost:decimal(38,2),profit:decimal(38,2),margin:decimal(38,6)",
    "report_product": "rank:int,product_id:string,product_name:string,brand:string,category_id:bigint,units:bigint,revenue:decimal(38,2),profit:decimal(38,2)",
    "report_sales": "grouping_level:int,country:string,city:string,district:string,orders:bigint,units:bigint,revenue:decimal(38,2)",
    "report_time": "grain:string,period:string,orders:bigint,units:bigint,revenue:decimal(38,2)",
    "review_rating_summary": "product_id:string,reviews:bigint,rated:bigint,avg_rating:double,unreadable:bigint,with_text:bigint",
    "seed_coupon_load": "coupon_id:string,column_name:string,reason:string,value:string",
    "shipment_carrier_summary": "carrier:string,shipments:bigint,orders:bigint,delivered:bigint,returned_or_lost:bigint,no_estimate:bigint,delivered_share:double",
    "sorted_fact_write": "order_id:string,order_detail_id:string,time_id:string,customer_id:string,location_id:string,product_id:string,category_id:string,shipment_id:string,quantity:bigint,price:decimal(10,2),cost_price:decimal(10,2),order_status:string,payment_status:string",
    "star_join": "order_detail_id:bigint,shipment_id:bigint,quantity:int,price:decimal(10,2),payment_status:string,loyalty_points:int,customer_status:string,country:string,city:string,district:string,brand:string,category_name:string,parent_category_id:bigint,carrier:string,full_date:date,is_weekend:tinyint",
    "support_ticket_summary": "issue_type:string,month:string,tickets:bigint,customers:bigint,with_order:bigint,unknown_order:bigint",
    "table_inspect": "table_name:string,column_name:string,ordinal:int,data_type:string,row_count:bigint",
    "vendor_finance_summary": "type:string,vendors:bigint,expense:decimal(38,2),revenue:decimal(38,2),net:decimal(38,2),incomplete:bigint",
    "warehouse_json_export": "product_key:string,json:string",
    "warehouse_sql": "country:string,carrier:string,orders:bigint,revenue:decimal(38,2)",
}


def test_every_job_is_pinned():
    assert set(available_jobs()) - {"refresh_warehouse"} == set(EXPECTED)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_output_schema(spark, sf0001, name):
    schema = available_jobs()[name](spark, sf0001).schema.simpleString()
    assert schema == f"struct<{EXPECTED[name]}>"
