"""Declared schemas of the retention tables.

Tables are read with these schemas rather than inferred ones, so a file that
drifts (a missing column, a changed type) fails the read instead of
silently yielding NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


# The twelve columns of a live login row.
LOGIN_COLUMNS = (
    "login_id bigint, customer_id bigint, contract_identity string, contract_type_id int, "
    "key_access_value string, key_access_type_id int, ext_system_id int, login_date timestamp_ntz, "
    "logout_date timestamp_ntz, provider_id int, login_type_id int, api_key string"
)

SCHEMAS: dict[str, T.StructType] = {
    "logins": _schema(LOGIN_COLUMNS),
    "login_archive": _schema(
        "login_id bigint, customer_id bigint, contract_identity string, contract_type_id int, "
        "key_access_value string, key_access_type_id int, ext_system_id int, login_date timestamp_ntz, "
        "logout_date timestamp_ntz, ip_address string, provider_id int, login_type_id int, api_key string, "
        "device_id string, archive_date date"
    ),
    "failed_logins": _schema(
        "login_id bigint, customer_id bigint, contract_identity string, contract_type_id int, "
        "key_access_value string, key_access_type_id int, ext_system_id int, login_date timestamp_ntz, "
        "logout_date timestamp_ntz, ip_address string, result string, provider_id int, login_type_id int, "
        "api_key string, device_id string"
    ),
    "failed_login_archive": _schema(
        "login_id bigint, customer_id bigint, contract_identity string, contract_type_id int, "
        "key_access_value string, key_access_type_id int, ext_system_id int, login_date timestamp_ntz, "
        "logout_date timestamp_ntz, ip_address string, result string, provider_id int, login_type_id int, "
        "api_key string, device_id string, archive_date date"
    ),
    "recovery_actions": _schema(
        "action_id bigint, customer_id bigint, action_type string, channel string, recovery_code string, "
        "status_id int, creation_date timestamp_ntz, completion_date timestamp_ntz"
    ),
    "reservations": _schema(
        "reserve_id bigint, contract_identity string, customer_id bigint, reserve_status_id int, "
        "amount_cents bigint, created_date timestamp_ntz, last_updated timestamp_ntz"
    ),
    "invalid_reservations": _schema(
        "reserve_id bigint, contract_identity string, reason string, invalidated_by string, last_updated timestamp_ntz"
    ),
    "tokens": _schema(
        "token_id bigint, customer_id bigint, token_type string, token_value string, status_id int, "
        "creation_date timestamp_ntz, lastupdate_date timestamp_ntz"
    ),
    "transaction_log": _schema(
        "transaction_id bigint, customer_id bigint, contract_identity string, transaction_type string, "
        "amount_cents bigint, request_body string, creation_date timestamp_ntz"
    ),
    "notification_requests": _schema(
        "notification_key bigint, customer_id bigint, channel string, requested_at timestamp_ntz, status string"
    ),
    "notification_details": _schema(
        "detail_id bigint, notification_key bigint, detail_seq int, template_name string, recipient string, "
        "payload string, last_updated timestamp_ntz"
    ),
    "notification_errors": _schema(
        "notification_key bigint, error_time timestamp_ntz, error_code string, error_message string, attempt int"
    ),
}

LOGIN_FIELDS = [f.name for f in SCHEMAS["logins"].fields]
FAILED_LOGIN_FIELDS = [f.name for f in SCHEMAS["failed_logins"].fields]
