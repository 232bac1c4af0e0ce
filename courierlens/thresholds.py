"""Business rules of the operations dashboard, in one place.

Thresholds are strict unless noted. Each operator takes its threshold as a keyword argument
whose default comes from here, so a team can change a rule for one report without forking code.
"""

# Speed: pings above this are anomalous in the speed chart and share.
SPEED_LIMIT_KMH = 150.0
# Speed: pings at or under this are plausible enough for KPIs (inclusive).
KPI_MAX_SPEED_KMH = 120.0
# Speed: pings above this are tagged as impossible in the anomaly table.
IMPOSSIBLE_SPEED_KMH = 200.0
# Durations: a delivery counts in delivery-time windows when strictly between 0 and this.
MAX_DELIVERY_SECONDS = 3600
# Durations: prep or delivery outside [0, this] is impossible; prep within it is KPI-safe.
MAX_DURATION_SECONDS = 7200
# Battery: pings under this percentage are low-battery alerts.
LOW_BATTERY_PCT = 15
# Arrival: events arriving more than this after they happened are late.
LATE_MILLIS = 60_000
# SLA: a delivery breaches when it arrives more than this after its estimate.
SLA_GRACE_MILLIS = 600_000
# Fraud: zones whose cancellation percentage exceeds this raise the fraud signal.
FRAUD_CANCEL_PCT = 10.0
# Spikes: a window is anomalous when its mean exceeds this multiple of the previous one (3/2).
SPIKE_FACTOR = (3, 2)
# Surge: orders of the last this many minutes of data; no idle courier divides by this.
SURGE_MINUTES = 30
SURGE_NO_SUPPLY_DIVISOR = 0.5
SURGE_ALERT = 2.0
# Freshness: a feed is Live when its newest event is younger than this many minutes.
LIVE_MINUTES = 60
# Data-quality targets: duplicates under this percent, late arrivals under this percent.
MAX_DUPLICATE_PCT = 1.0
MAX_LATE_PCT = 5.0
# Assignments: a courier stays busy this long after delivery or cancellation.
BUSY_TAIL_SECONDS = 60
# Sessions: a gap longer than this between pings starts a new session.
SESSION_GAP_SECONDS = 30

# Bands: (strict lower bound, label) checked in order, then the fallback label.
CANCELLATION_BANDS = ([(15, "red"), (8, "amber")], "green")
LATE_DELIVERY_BANDS = ([(20, "red"), (10, "amber")], "green")
DEMAND_SUPPLY_BANDS = ([(2, "OVERLOADED"), (1, "STRESSED")], "HEALTHY")
SURGE_BANDS = ([(4, "Critical"), (2, "Warning")], "Normal")
SPEED_ANOMALY_BANDS = ([(3, "red"), (1, "amber")], "neutral")
