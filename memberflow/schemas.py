"""Declared schemas of the stored sheets and event feeds, as they arrive.

Sheets keep dates as text; event feeds carry wall-clock timestamps without a
zone.  Money is DECIMAL(18,2) and stock amounts DECIMAL(18,3).  ``_seq`` is
the append order of a sheet.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(18, 3)
S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW = {
    "packages": _schema(("name", S), ("price", MONEY), ("duration", I), ("trainers", S),
                        ("cardio_access", S), ("sauna_access", S), ("steam_room", S),
                        ("timings", S), ("_seq", L)),
    "staff": _schema(("username", S), ("name", S), ("phone", S), ("address", S), ("dob", S),
                     ("age", I), ("gender", S), ("salary", MONEY), ("next_of_kin_name", S),
                     ("next_of_kin_phone", S), ("privileges", S), ("staff_type", S),
                     ("_seq", L)),
    "inventory": _schema(("id", L), ("stock_type", S), ("servings", QTY),
                         ("cost_per_serving", MONEY), ("profit_per_serving", MONEY),
                         ("other_charges", MONEY), ("date_added", S), ("_seq", L)),
    "custom_products": _schema(("product_id", L), ("product_name", S), ("ingredients", S),
                               ("final_price", MONEY), ("created_by", S),
                               ("creation_date", S), ("_seq", L)),
    "members": _schema(("member_id", L), ("name", S), ("phone", S), ("gender", S), ("dob", S),
                       ("address", S), ("package", S), ("join_date", S),
                       ("next_of_kin_name", S), ("next_of_kin_phone", S),
                       ("medical_conditions", S), ("weight", S), ("height", S),
                       ("status", S), ("payment_status", S), ("_seq", L)),
    "member_edits": _schema(("edit_id", L), ("member_id", L), ("action", S), ("name", S),
                            ("phone", S), ("gender", S), ("dob", S), ("address", S),
                            ("medical_conditions", S), ("package", S), ("weight", S),
                            ("height", S), ("next_of_kin_name", S), ("next_of_kin_phone", S),
                            ("edited_at", TS)),
    "payments": _schema(("member_id", L), ("member_name", S), ("package", S), ("amount", MONEY),
                        ("additional_cost", MONEY), ("package_discount", MONEY),
                        ("additional_discount", MONEY), ("date", S), ("comments", S),
                        ("status", S), ("remaining_days", I), ("total", S), ("_seq", L)),
    "payment_requests": _schema(("request_id", L), ("member_id", L), ("package_amount", MONEY),
                                ("package_discount", MONEY), ("additional_cost", MONEY),
                                ("additional_discount", MONEY), ("comments", S),
                                ("payment_date", S), ("requested_at", TS)),
    "attendance_events": _schema(("event_id", L), ("member_id", L), ("ts", TS), ("action", S)),
    "staff_attendance_events": _schema(("event_id", L), ("username", S), ("ts", TS),
                                       ("action", S)),
    "sale_headers": _schema(("sale_id", L), ("ts", TS), ("staff_name", S),
                            ("payment_method", S)),
    "cart_events": _schema(("sale_id", L), ("sku", S), ("quantity", I), ("action", S),
                           ("_seq", L)),
}

# Tables a backup or profile covers, in a stable order.
STORED_TABLES = ["packages", "staff", "inventory", "custom_products", "members", "member_edits",
                 "payments", "payment_requests", "attendance_events", "staff_attendance_events",
                 "sale_headers", "cart_events"]

# Columns an edit form writes over a member profile.
MEMBER_EDIT_FIELDS = ["name", "phone", "gender", "dob", "address", "medical_conditions",
                      "package", "weight", "height", "next_of_kin_name", "next_of_kin_phone"]

# Privileges an account can hold, in their canonical order.
PRIVILEGES = ["members", "member_attendance", "staff_attendance", "payments", "reports",
              "staff", "sales", "inventory", "packages"]
