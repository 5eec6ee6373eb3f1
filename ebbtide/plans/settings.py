"""Policy presets of the retention jobs.

These are the parameters the nightly jobs run with. ``DEFAULT_AS_OF`` is the
run instant used when a caller gives none; production schedules pass their
own ``as_of`` so a run is repeatable and previewable.
"""

from __future__ import annotations

from ebbtide.functions.calendar import Age
from ebbtide.operators.archive import ArchivePolicy, Exemption, PassCaps
from ebbtide.operators.ownership import Parent
from ebbtide.operators.purge import TtlRule

# Run instant used when none is given: the 03:00 nightly run on the last day the tables cover.
DEFAULT_AS_OF = "2026-06-30 03:00:00"

# Service accounts: customer ids from this value upward are busy system accounts.
SERVICE_ACCOUNT_MIN_ID = 7_000_000_000
SERVICE_ACCOUNTS = Exemption(min_id=SERVICE_ACCOUNT_MIN_ID)

# Notification templates whose details are never purged by age.
PROTECTED_TEMPLATES = ("WinnerNotification",)

# Columns written as NULL when logins are archived.
LOGIN_NULL_COLUMNS = {"ip_address": "string", "device_id": "string"}

LOGIN_ARCHIVE_POLICY = ArchivePolicy(
    group="customer_id",
    time_col="login_date",
    key="login_id",
    keep=1,
    age=Age(years=1),
    exempt=SERVICE_ACCOUNTS,
    null_columns=LOGIN_NULL_COLUMNS,
)

FAILED_LOGIN_ARCHIVE_POLICY = ArchivePolicy(
    group="customer_id",
    time_col="login_date",
    key="login_id",
    keep=5,
    age=Age(years=1),
)

# One pass of the batch archive jobs: 100 customers, 500 surplus ids, 500 head ids, 1000 deletions.
CAPPED_PASS = PassCaps(max_groups=100, max_rows=500, head=500, max_deletes=1000)

# Nightly budget of the batch purges: at most 200 passes of 1000 rows.
BATCH_ROWS = 1000
MAX_PASSES = 200

# The seven time-to-live rules, by table. Statuses: recovery actions 1, 3, 6, 7 are finished;
# reservation status 1 is requested; token statuses 1, 2, 3 are validated, expired, invalidated.
TTL_RULES: dict[str, TtlRule] = {
    "login_archive": TtlRule("login_date", Age(years=1), inclusive=True),
    "failed_login_archive": TtlRule("login_date", Age(years=1), inclusive=True),
    "recovery_actions": TtlRule("creation_date", Age(days=31), status_col="status_id", statuses=(1, 3, 6, 7)),
    "reservations": TtlRule("last_updated", Age(months=3), status_col="reserve_status_id", statuses=(1,)),
    "invalid_reservations": TtlRule("last_updated", Age(months=3)),
    "tokens": TtlRule("lastupdate_date", Age(months=3), status_col="status_id", statuses=(1, 2, 3)),
    "transaction_log": TtlRule("creation_date", Age(days=31)),
}

# Notification purges: details untouched for nine months (time of day kept), errors a year old.
NOTIFICATION_DETAIL_AGE = Age(months=9)
NOTIFICATION_ERROR_AGE = Age(years=1)
NOTIFICATION_TABLES = ("notification_details", "notification_errors", "notification_requests")

# Tables without a customer id, and the rows that their own keys belong to.
PARENTS = {
    "invalid_reservations": Parent("reservations", "reserve_id"),
    "notification_details": Parent("notification_requests", "notification_key"),
    "notification_errors": Parent("notification_requests", "notification_key"),
}

# Personal data: columns that a masked copy replaces, and free text that it leaves out.
MASKED_COLUMNS = (
    "customer_id", "contract_identity", "key_access_value", "recipient", "ip_address", "device_id", "api_key", "token_value", "recovery_code",
)
EMPTIED_COLUMNS = ("request_body", "payload", "error_message")

# The column each table is aged by; writers sort rows by it within each file so later age
# filters can skip row groups by their min/max statistics.
EXPIRY_COLUMNS = {
    "logins": "login_date",
    "failed_logins": "login_date",
    **{name: rule.time_col for name, rule in TTL_RULES.items()},
    "notification_details": "last_updated",
    "notification_errors": "error_time",
    "notification_requests": "requested_at",
}
