"""Default job parameters. Jobs never read the system clock or environment variables."""

from datetime import date

# Logical date of the run.
RUN_DATE = date(2024, 2, 1)

# Studies whose extracts are refreshed.
ACTIVE_STUDIES = ("ZT30100",)

# Train/test split date: models train on data known before it and are evaluated on later data.
TRAINING_CUTOFF = date(2023, 7, 1)

# Image share mount point, slide library path prefix, and slide viewer base URL.
IMAGE_MOUNT = "/mnt/imaging/share/whole_slide/"
LIBRARY_PREFIX = "tox_scan_lib"
VIEWER_BASE = "https://viewer.example/"

# Destination name that the central lab uses for shipments to the biorepository.
BIOREPOSITORY = "Central Biorepository"

# Maximum number of new files per streaming micro-batch.
FILES_PER_BATCH = 1_000
