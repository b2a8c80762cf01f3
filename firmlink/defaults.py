"""Default values for parameters shared by multiple jobs."""

from datetime import date, datetime

# Timestamp recorded on every model, and the latest valid registration start date. A fixed default
# makes runs reproducible; the CLI passes the current time instead.
RUN_TIME = datetime(2025, 6, 30)

# Start dates for the monthly and current match tables.
FIRST_MONTH = date(2025, 1, 1)
FIRST_SNAPSHOT = datetime(2025, 4, 1)

# Incremental jobs treat rows ingested at or after this time as the latest load.
LOAD_CUTOFF = datetime(2025, 6, 1)

# Models are trained on data available before this time and evaluated on the rest.
TRAINING_CUTOFF = datetime(2025, 5, 1)

CRAWL_YEAR = 2025
ARCHIVE_URL = "https://archive.example/"

# Country filters for pages: a loose substring match and a strict host suffix match.
DOMAIN_SUBSTRING = ".au"
HOST_SUFFIX = ".au.example"

# Maximum edit distance (inclusive) for two names to be a likely match.
MAX_EDITS = 2

# A host whose pages mention this many businesses is classified as a business directory.
DIRECTORY_BUSINESSES = 10
