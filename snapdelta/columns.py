"""Names and codes for the metadata columns added by the library."""

SOURCE = "source"
VERSION = "version_ts"
SUPERKEY = "row_sha1"

# Landed-file table columns (one row per file).
FILE_ID = "file_id"
CONTENT = "content"

# Manifest columns (one row per chunk).
CHUNK_SEQ = "chunk_seq"
NUM_ROWS = "num_rows"
FIRST_LABEL = "first_label"
LAST_LABEL = "last_label"
TAG = "tag"
CANON_TAG = "canon_tag"
FILENAME = "filename"
ROW_OFFSET = "row_offset"
FILE_ROWS = "file_rows"

# A diff row is a table row plus one of these two action codes.
ACTION = "action_code"
DELETION = 0
ADDITION = 1
