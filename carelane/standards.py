"""The service's waiting-time standards and recording conventions."""

# National standards, in days to the first treatment.
RT_REFERRAL_STANDARD_DAYS = 31
ONCOLOGY_REFERRAL_STANDARD_DAYS = 62

# Margins around the target of an urgency (RCR) category, in days.
AT_RISK_DAYS = 7
MINOR_BREACH_DAYS = 7

# An earliest clinically appropriate date (ECAD) may precede its referral by this many days.
ECAD_LOOKBACK_DAYS = 7

# A first clinic booked further ahead than this is a planned follow-up rather than a wait.
DEFERRED_CLINIC_DAYS = 84

# Maximum wait for a first clinic, in days, per red/amber/green (RAG) status; longer waits are red.
CLINIC_RAG_THRESHOLDS = {"GREEN": 14, "AMBER": 21}

# Lookback window for operational metrics and horizon for the demand outlook, in days.
RECENT_DAYS = 30
OUTLOOK_DAYS = 30

# A gap longer than this between two machine slots starts a new course of treatment.
COURSE_BREAK_DAYS = 14

# Referral sources that are external providers.
EXTERNAL_PROVIDERS = ("SRH", "IOW")

# Placeholder IDs for dummy patients used in machine checks and for unknown NHS numbers.
DUMMY_PATIENT_PREFIX = "ZZZZ"
UNKNOWN_NHS_NUMBER = "0000000000"
