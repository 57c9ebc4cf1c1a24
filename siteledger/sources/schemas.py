"""Declared schemas of every table the jobs read.

Tables are always read with these schemas, never inferred, so a file with
a drifted column fails loudly or reads as NULL instead of silently
changing types. Money and quantities are decimal(18,4), days are dates and
stamps are timestamps without a zone.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_TASK_ROW = (
    "struct<idx:int,task:string,subject:string,is_group:boolean,status:string,"
    "boq_amount:decimal(18,4),sales_invoice:string>"
)
_MATERIAL = (
    "struct<name:string,idx:int,item_code:string,item_name:string,description:string,"
    "qty:decimal(18,4),uom:string,warehouse:string,rate:decimal(18,4),amount:decimal(18,4)>"
)
_SERVICE = (
    "struct<name:string,idx:int,item_code:string,item_name:string,description:string,"
    "qty:decimal(18,4),uom:string,rate:decimal(18,4),amount:decimal(18,4),supplier:string>"
)
_BIN = "struct<warehouse:string,actual_qty:decimal(18,4),valuation_rate:decimal(18,4)>"
_PRICE = (
    "struct<name:string,price_list:string,uom:string,supplier:string,"
    "price_list_rate:decimal(18,4),valid_from:date,valid_upto:date>"
)
_ORDER_ITEM = (
    "struct<idx:int,item_code:string,item_name:string,description:string,uom:string,"
    "qty:decimal(18,4),rate:decimal(18,4)>"
)
_VOUCHER_ITEM = (
    "struct<idx:int,item_code:string,warehouse:string,qty:decimal(18,4),uom:string,"
    "done_qty:decimal(18,4),rate:decimal(18,4)>"
)
_REPAIR = (
    "struct<name:string,failure_date:date,completion_date:date,repair_cost:decimal(18,4),docstatus:int>"
)

DDL: dict[str, str] = {
    "project": (
        "name string, project_name string, customer string, status string, priority string, "
        "percent_complete double, expected_start_date date, expected_end_date date, "
        "estimated_costing decimal(18,4), sales_order string, boq_total decimal(18,4), "
        f"docstatus int, creation timestamp_ntz, modified timestamp_ntz, task_rows array<{_TASK_ROW}>"
    ),
    "task": (
        "name string, subject string, description string, project string, status string, "
        "priority string, progress double, is_group boolean, is_milestone boolean, "
        "parent_task string, lft bigint, rgt bigint, exp_start_date date, exp_end_date date, "
        "boq_section string, item_type string, item_code string, uom string, qty decimal(18,4), "
        "rate decimal(18,4), boq_amount decimal(18,4), sales_order string, sales_invoice string, "
        "docstatus int, creation timestamp_ntz, modified timestamp_ntz"
    ),
    "task_edit": (
        "edit_id bigint, task string, field string, value string, edited_by string, "
        "edited_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "boq_upload": (
        "name string, project string, mode string, file_name string, uploaded_by string, "
        "uploaded_at timestamp_ntz, content string"
    ),
    "boq_line": (
        "name string, parent string, idx int, row_type string, title string, item_type string, "
        "item_code string, uom string, qty decimal(18,4), rate decimal(18,4), amount decimal(18,4), "
        "description string, task string, remarks string, creation timestamp_ntz, modified timestamp_ntz"
    ),
    "boq_estimate": (
        "name string, parent string, idx int, row_type string, title string, item_type string, "
        "item_code string, uom string, qty decimal(18,4), rate decimal(18,4), amount decimal(18,4), "
        "description string, task string, creation timestamp_ntz, modified timestamp_ntz"
    ),
    "job_card": (
        "name string, task string, project string, customer string, status string, docstatus int, "
        "scheduled_date date, completion_date date, technician string, description string, "
        "notes string, set_warehouse string, total_material_cost decimal(18,4), "
        "total_service_cost decimal(18,4), stock_entry string, purchase_invoice string, "
        "amended_from string, creation timestamp_ntz, modified timestamp_ntz, "
        f"materials array<{_MATERIAL}>, services array<{_SERVICE}>"
    ),
    "item_master": (
        "name string, item_name string, item_group string, stock_uom string, "
        "last_purchase_rate decimal(18,4), valuation_rate decimal(18,4), standard_rate decimal(18,4), "
        f"disabled boolean, bins array<{_BIN}>, prices array<{_PRICE}>"
    ),
    "sales_order": (
        "name string, customer string, project string, status string, docstatus int, "
        "transaction_date date, delivery_date date, grand_total decimal(18,4), "
        f"creation timestamp_ntz, modified timestamp_ntz, items array<{_ORDER_ITEM}>"
    ),
    "sales_invoice": (
        "name string, customer string, project string, remarks string, posting_date date, "
        "due_date date, grand_total decimal(18,4), outstanding_amount decimal(18,4), "
        "is_return boolean, docstatus int, creation timestamp_ntz, modified timestamp_ntz"
    ),
    "purchase_invoice": (
        "name string, supplier string, project string, job_card string, remarks string, "
        "posting_date date, due_date date, grand_total decimal(18,4), "
        "outstanding_amount decimal(18,4), is_return boolean, docstatus int, "
        "creation timestamp_ntz, modified timestamp_ntz"
    ),
    "voucher": (
        "name string, doctype string, stock_entry_type string, docstatus int, posting_date date, "
        f"remarks string, creation timestamp_ntz, modified timestamp_ntz, items array<{_VOUCHER_ITEM}>, "
        "payment_type string, party string, paid_amount decimal(18,4), status string, schedule_date date"
    ),
    "employee": (
        "name string, employee_name string, department string, designation string, status string, "
        "date_of_joining date, creation timestamp_ntz"
    ),
    "attendance": (
        "name string, employee string, employee_name string, attendance_date date, status string, "
        "in_time timestamp_ntz, out_time timestamp_ntz, working_hours double, docstatus int, "
        "creation timestamp_ntz"
    ),
    "staff_record": (
        "name string, doctype string, employee string, leave_type string, from_date date, to_date date, "
        "status string, docstatus int, creation timestamp_ntz, payment_days double, "
        "gross_pay decimal(18,4), net_pay decimal(18,4), modified timestamp_ntz"
    ),
    "asset": (
        "name string, asset_name string, asset_category string, status string, docstatus int, "
        f"purchase_date date, purchase_amount decimal(18,4), repairs array<{_REPAIR}>"
    ),
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
        "p_retailprice double"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double"
    ),
    "events": (
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
}


def schema(table: str) -> StructType:
    """The declared schema of ``table``."""
    return StructType.fromDDL(DDL[table])
