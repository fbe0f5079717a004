"""Default parameters of the monitoring and capacity jobs.

Every operator takes these as keyword arguments; the values below are the
defaults of the monitoring dashboard and the scaling policy.
"""

# Access-log line grammar: host, ident and user as "- -", bracketed time,
# quoted request (greedy, may be empty or contain quotes), numeric status and a
# non-space size field. Anchored at the start; anything may follow.
# (?U): Unicode character classes, so \s includes U+00A0 and U+0085.
# (?d): only "\n" ends a line, so "." also matches U+0085, CR and U+2028.
LINE_PATTERN = r'(?dU)^(\S+) - - \[([^\]]+)\] "(.*)" (\d+) (\S+)'
# The same grammar consuming the rest of the line, so one replacement can lay
# the five fields out NUL-separated. Only the rest may hold line breaks.
LINE_PATTERN_WHOLE = r'(?dU)^(\S+) - - \[([^\]]+)\] "(.*)" (\d+) (\S+)(?s:.*)'

# HTTP methods recognised at the start of the request text, tried in this order.
HTTP_METHODS = ("GET", "POST", "PUT", "DELETE", "HEAD", "OPTIONS", "PATCH", "CONNECT", "TRACE")

# Request text: method prefix, optional white space, path (a non-space run),
# optional white space, then an HTTP/<digits>.<digits> protocol. Case-insensitive.
REQUEST_PATTERN = (
    r"(?iU)^(" + "|".join(HTTP_METHODS) + r")\s*(?:(\S+)\s*(HTTP/\d+\.\d+)?)?"
)

# Log time text, e.g. "01/Jul/1995:00:00:01 -0400" or "1/jul/1995:00:00:01 -04:00".
TIME_FORMAT = "d/MMM/yyyy:HH:mm:ss [XXX][XX]"
TIME_PATTERN = r"^\d{1,2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{2}:?\d{2}$"

# Time-series view bucket widths in minutes; 5 minutes is the default view and
# an unknown label falls back to 1 minute.
BUCKET_WIDTHS_MIN = (1, 5, 15, 30, 60)
BUCKET_LABELS = {"1 min": 1, "5 min": 5, "15 min": 15, "30 min": 30, "1 hour": 60}
DEFAULT_BUCKET_MIN = 5

# Dashboard.
SNAPSHOT_WINDOW_S = 60          # trailing window of the "current" metrics, both ends inclusive
ERROR_ALERT_PCT = 5.0           # alert when the error share is strictly above this
LOG_VIEW_ROWS = 5000            # rows retained by the log view
TAIL_ROWS = 50                  # lines in the terminal tail
BAND_MODERATE = 50.0            # utilisation bands: Normal < 50 <= Moderate < 80 <= High
BAND_HIGH = 80.0

# Simulated utilisation.
BASE_CPU_PCT = 10.0             # idle CPU share
CPU_PCT_PER_RPS = 2.0           # CPU points per request per second
BASE_MEMORY_MB = 512.0
MEMORY_KB_PER_ROW = 0.1
TOTAL_MEMORY_MB = 4096.0
SERIES_ROWS_PER_POSITION = 10   # rows assumed held per second of the utilisation series

# Forecast and scaling.
MIN_HISTORY = 10                # fewer points give an empty forecast
HORIZON = 5                     # forecast steps (minutes)
HISTORY_LENGTH = 60             # points a caller sends with each scaling request
GRID_STEP = 0.1                 # smoothing-parameter grid, 0 <= beta <= alpha <= 1
SSE_DECIMALS = 6                # the fit minimises the SSE rounded to this many decimals
LOAD_DECIMALS = 6               # the predicted load is rounded before sizing
CAPACITY_PER_INSTANCE = 1000.0  # requests per minute one instance serves
SCALE_OUT_UTILISATION = 0.8     # scale out above 80 % of the capacity below the suggestion
COST_PER_INSTANCE_HOUR = 0.05
COOLDOWN_MIN = 5.0
SPIKE_Z = 3.0

# Streaming.
WATERMARK_DELAY_S = 600         # rows older than (latest earlier event time - 10 min) are late
