"""The shipped event mappings: background jobs, view requests, audit events and logins.

Files are scoped by an anchored ``eventType=<type>`` segment at any depth, with any file
extension. In the job and view-request tables each column reads the top-level key of the
same name, except ``eventType``, which comes from the path.
"""

from __future__ import annotations

from auditlake.operators.mapping import Input, Mapping

# Columns shared by job and view-request events, in output order (name, declared type).
COMMON_COLUMNS = (
    ("eventTime", "timestamp"), ("eventProcessedTime", "timestamp"), ("eventType", "string"),
    ("actorUserId", "int64"), ("actorUserLuid", "string"), ("eventOutcome", "string"),
    ("eventOutcomeReason", "string"), ("initiatingUserId", "int64"), ("initiatingUserLuid", "string"),
    ("licensingRoleName", "string"), ("siteLuid", "string"), ("siteRoleId", "int64"),
    ("systemAdminLevel", "int64"),
)

# Job columns after the common ones: both types, then background_job only, then bridge_job only.
JOB_COLUMNS = (
    ("eventState", "string"), ("jobId", "int64"), ("jobLuid", "string"), ("jobType", "string"),
    ("duration", "int64"), ("notes", "string"), ("objLuid", "string"), ("objName", "string"),
    ("objRepositoryUrl", "string"), ("objRevision", "string"), ("objType", "string"),
    ("siteName", "string"),
    ("args", "string"), ("eventInitiatedTime", "timestamp"), ("isRunNow", "boolean"),
    ("objOwnerLuid", "string"), ("objOwnerName", "string"), ("objSize", "int64"),
    ("podName", "string"), ("projectLuid", "string"), ("projectName", "string"),
    ("projectOwnerEmail", "string"), ("projectOwnerLuid", "string"), ("scheduleLuid", "string"),
    ("scheduleName", "string"), ("taskId", "int64"), ("taskLuid", "string"), ("timeZone", "int64"),
    ("bridgeClientComputerName", "string"), ("bridgeClientDeviceLuid", "string"),
    ("bridgeClientOwnerLuid", "string"), ("bridgeClientOwnerName", "string"),
    ("bridgeClientVersion", "string"), ("poolId", "string"), ("poolName", "string"),
)

BACKGROUND_JOB_ONLY = (
    "args", "eventInitiatedTime", "isRunNow", "objOwnerLuid", "objOwnerName", "objSize", "podName",
    "projectLuid", "projectName", "projectOwnerEmail", "projectOwnerLuid", "scheduleLuid",
    "scheduleName", "taskId", "taskLuid", "timeZone",
)
BRIDGE_JOB_ONLY = (
    "bridgeClientComputerName", "bridgeClientDeviceLuid", "bridgeClientOwnerLuid",
    "bridgeClientOwnerName", "bridgeClientVersion", "poolId", "poolName",
)

VIEW_REQUEST_COLUMNS = (
    ("duration", "int64"), ("endpointName", "string"), ("ipAddress", "string"), ("method", "string"),
    ("referrer", "string"), ("requestId", "string"), ("requestUri", "string"),
    ("sessionId", "string"), ("siteName", "string"), ("siteUri", "string"), ("userAgent", "string"),
    ("viewLuid", "string"), ("viewName", "string"),
    ("viewRepoUrl", "string"), ("vizqlSessionId", "string"), ("workbookLuid", "string"),
    ("workbookName", "string"), ("workbookRevision", "int64"),
)

# Audit events: output columns, then each type's source key for them, in the same order.
AUDIT_COLUMNS = (
    ("event_time", "datetime"), ("event_type", "string"), ("user_id", "string"),
    ("site_id", "string"), ("resource_type", "string"), ("resource_id", "string"),
)
AUDIT_SOURCES = {
    "Login": ("timestamp", "type", "userId", "siteId", None, None),
    "Logout": ("timestamp", "type", "userId", "siteId", None, None),
    "View": ("eventTime", "eventType", "actorId", "siteId", "resourceType", "resourceId"),
    "Download": ("created_at", "eventType", "user_id", "site_id", "resourceType", "resource_id"),
}

LOGIN_COLUMNS = (("login_time", "datetime"), ("user_id", "string"), ("site_id", "string"))
LOGIN_SOURCES = ("timestamp", "userId", "siteId")


def _same_name(columns, skip=()) -> dict[str, str | None]:
    return {
        name: ("$eventType" if name == "eventType" else (None if name in skip else name))
        for name, _ in columns
    }


def _folder(event_type: str) -> str:
    return f"**/eventType={event_type}"


def background_jobs() -> Mapping:
    columns = COMMON_COLUMNS + JOB_COLUMNS
    return Mapping(
        name="background_jobs",
        columns=columns,
        inputs=(
            Input("background_job", _folder("background_job"), "*", _same_name(columns, BRIDGE_JOB_ONLY)),
            Input("bridge_job", _folder("bridge_job"), "*", _same_name(columns, BACKGROUND_JOB_ONLY)),
        ),
    )


def view_requests() -> Mapping:
    columns = COMMON_COLUMNS + VIEW_REQUEST_COLUMNS
    return Mapping(
        name="view_requests",
        columns=columns,
        inputs=(Input("vizql_http_request", _folder("vizql_http_request"), "*", _same_name(columns)),),
    )


def audit_events() -> Mapping:
    names = [c for c, _ in AUDIT_COLUMNS]
    return Mapping(
        name="audit_events",
        columns=AUDIT_COLUMNS,
        inputs=tuple(
            Input(t, _folder(t), "*", dict(zip(names, src))) for t, src in AUDIT_SOURCES.items()
        ),
    )


def logins() -> Mapping:
    names = [c for c, _ in LOGIN_COLUMNS]
    return Mapping(
        name="logins",
        columns=LOGIN_COLUMNS,
        inputs=(Input("Login", _folder("Login"), "*", dict(zip(names, LOGIN_SOURCES))),),
    )


PRESETS = {
    "background_jobs": background_jobs,
    "view_requests": view_requests,
    "audit_events": audit_events,
    "logins": logins,
}
