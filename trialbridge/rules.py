"""Business rules as plain data: constants the flows share.

Callers may pass their own values wherever a function takes a rule as a
parameter; these are the defaults.
"""

from __future__ import annotations

# The cursor used when a flow has never committed one (ISO-8601, UTC).
DEFAULT_CURSOR = "2000-01-01T00:00:00.000Z"

# Study eligibility for creation in the target system.
ELIGIBLE_STUDY_STATE = "active_state__v"
MILESTONE_SETS = ("MMS000000007310", "MMS000000000412", "MMS000000007301")

# Partner organisation keywords that mark a study as using an IRT
# (interactive response technology) partner; matched case-insensitively.
PARTNER_KEYWORDS = ("randoserve", "allocix")
IRT_LABEL = "IRT study"
NON_IRT_LABEL = "Non IRT study"

# Organisation named in every study-creation request body.
DEFAULT_ORGANIZATION = "Helix Clinical Sponsor"

# Status value of an active study or site.
ACTIVE_STATUS = "active__v"

# Assignment eligibility for a target-system user account.
EXCLUDED_PERSON_TYPE = "Internal"
ELIGIBLE_PREVIOUS_STATE = "active__c"

# Source team role -> target study role. Anything else maps to "".
PRINCIPAL_INVESTIGATOR_ROLE = "CDMS Principal Investigator"
COORDINATOR_ROLE = "CDMS Clinical Research Coordinator"
ROLE_MAP = {
    "Deputy Investigator": PRINCIPAL_INVESTIGATOR_ROLE,
    "Laboratory Staff": COORDINATOR_ROLE,
    "Principal Investigator": PRINCIPAL_INVESTIGATOR_ROLE,
    "Regulatory Document Co-ordinator": COORDINATOR_ROLE,
    "Study Co-ordinator": COORDINATOR_ROLE,
    "Study Nurse": COORDINATOR_ROLE,
    "Subinvestigator": PRINCIPAL_INVESTIGATOR_ROLE,
}

# The user-import template: CSV headers in file order.
TEMPLATE_HEADERS = (
    "User Name", "Email", "User Type", "Title", "Last Name", "First Name", "Company",
    "Federated ID", "Language", "Locale", "Timezone", "Security Policy", "Cross Study Role",
    "Activation Date", "Send Welcome Email", "Add as Principal Investigator", "Study",
    "Study Environment", "Access to All Environments", "Study Role", "Access to All Sites",
    "Study Access", "Country Access", "Site Access", "Ignore LMS Status", "Domain Administrator",
    "Service Availability Notifications", "Product Announcement Emails", "Status",
)


def template_column(header: str) -> str:
    """Column name of a template header in landed tables: lower case, '_' for spaces."""
    return header.lower().replace(" ", "_")


TEMPLATE_COLUMNS = tuple(template_column(h) for h in TEMPLATE_HEADERS)

# Assignment fields renamed into template headers by the person export.
PERSON_RENAMES = {
    "email__clin": "Email",
    "name__v": "Full Name",
    "last_name__v": "Last Name",
    "first_name__v": "First Name",
    "person_type": "Person Type",
    "team_role": "Team Role",
    "site_connect_user__v": "Site Connect User",
    "study_name": "Study",
    "study_status": "Study Status",
    "country": "Country Access",
    "site_name": "Site Access",
    "start_date__clin": "Activation Date",
    "end_date__clin": "End Date",
    "state__v": "State",
    "study_role": "Study Role",
}

# Constant template values the person export writes (they overwrite fetched
# values; Country Access is blanked on purpose). The security policy is
# customer specific and therefore passed by the caller.
TEMPLATE_CONSTANTS = {
    "User Type": "Site",
    "Title": "",
    "Federated ID": "",
    "Company": "",
    "Language": "en",
    "Locale": "en_GB",
    "Timezone": "(GMT+01:00) Central European Time (Europe/Berlin)",
    "Cross Study Role": "",
    "Send Welcome Email": "Yes",
    "Add as Principal Investigator": "No",
    "Access to All Environments": "No",
    "Access to All Sites": "No",
    "Study Access": "Enabled",
    "Country Access": "",
    "Ignore LMS Status": "No",
    "Domain Administrator": "",
    "Service Availability Notifications": "No",
    "Product Announcement Emails": "No",
    "Status": "Active",
}

# Validation verdicts and their messages ({n} is the 1-based file line: row_idx + 2).
UNKNOWN_STUDY = "UNKNOWN_STUDY"
UNKNOWN_SITE = "UNKNOWN_SITE"
EXISTS_BOTH = "EXISTS_BOTH"
EXISTS_CDMS = "EXISTS_CDMS"
EXISTS_CTMS = "EXISTS_CTMS"
MESSAGES = {
    UNKNOWN_STUDY: "Row {n}: Study '{study}' does not exist for user '{user}'.",
    UNKNOWN_SITE: "Row {n}: Site(s) {list} do not exist for study '{study}' and user '{user}'.",
    EXISTS_BOTH: "Row {n}: User '{user}' already exists in BOTH CDMS and CTMS.",
    EXISTS_CDMS: "Row {n}: User '{user}' already exists in CDMS.",
    EXISTS_CTMS: "Row {n}: User '{user}' already exists in CTMS.",
}
# The older flat-list validators name no study in the site message.
FLAT_SITE_MESSAGE = "Row {n}: Site(s) {list} do not exist for user '{user}'."

# Study-creation outcomes and failure-ledger reasons.
MISSING_REQUIRED = "MISSING_REQUIRED"
VERIFIED = "VERIFIED"
CREATED_NOT_FOUND = "CREATED_NOT_FOUND"
CREATE_FAILED = "CREATE_FAILED"
HALTED = "HALTED"
READY = "READY"
REASONS = {
    MISSING_REQUIRED: "Missing name or external_id",
    CREATED_NOT_FOUND: "Created but not found",
    CREATE_FAILED: "Creation request failed",
}
SESSION_EXPIRED = "SESSION_EXPIRED"
SUCCESS = "SUCCESS"
INVALID_SESSION_ERROR = "INVALID_SESSION_ID"

# Landing lag above which an assignment change counts as late (seconds).
LATE_LANDING_SECONDS = 48 * 3600

SYSTEMS = ("CDMS", "CTMS")
