"""The deployment settings used by the ready-made jobs.

These are ordinary option objects; a team running its own deployment passes its own values to the
operators instead.
"""

from __future__ import annotations

from dataclasses import replace

from eventledger.operators.handling import HandlingPolicy, Labels
from eventledger.operators.gates import ContentPolicy, ContentRule, SignaturePolicy, SignatureRule, SizeLimits
from eventledger.operators.custody import CustodyOptions
from eventledger.operators.metadata import MetadataPolicy, SubjectRule
from eventledger.operators.pipeline import IngestConfig
from eventledger.operators.ordering import Lane, LanePolicy
from eventledger.operators.protect import EncryptionPolicy, EncryptionRule
from eventledger.operators.routing import TableRoute
from eventledger.operators.reports import FamilyPolicy, FamilyRule, SharePolicy
from eventledger.sinks.spool import SpoolLimits

# Subject rules for priority, classification and labels, in evaluation order.
METADATA_POLICY = MetadataPolicy(
    rules=(
        SubjectRule("alerts.*", priority="urgent"),
        SubjectRule("orders.>", classification="internal", labels=("orders",)),
        SubjectRule(">", labels=("feed",)),
    ),
    default_priority="normal",
    default_classification="unclassified",
    default_labels=(),
)

STORE_DELAY_SECONDS = 2


# Payment messages must be signed with an HMAC key from the keyring.
SIGNATURE_POLICY = SignaturePolicy(rules=(SignatureRule("payments.>"),))

# Size limits of the ingest gate.
SIZE_LIMITS = SizeLimits(
    payload_bytes=65_536,
    header_count=16,
    header_name_bytes=64,
    header_value_bytes=1_024,
    header_total_bytes=4_096,
    label_count=8,
    label_bytes=32,
    labels_total_bytes=256,
)

# Content rules; every matching rule applies.
CONTENT_POLICY = ContentPolicy(
    rules=(
        ContentRule(">", require_classification=True),
        ContentRule("orders.*", required_labels=("orders", "audit")),
        ContentRule("payments.>", require_priority=True),
    )
)


# Privacy-safe subject family labels for metrics.
FAMILY_POLICY = FamilyPolicy(
    allow=(
        FamilyRule("orders.*", "orders"),
        FamilyRule("payments.>", "payments"),
        FamilyRule("telemetry.>", "sha256", mode="sha256"),
        FamilyRule("tracks.*.position", "subject", mode="subject"),
    ),
    deny=("orders.secret",),
    max_labels=20,
    overflow="other",
)

# Metric release policy: nothing passes unless allowed; deny wins.
SHARE_POLICY = SharePolicy(
    allow=("dead_letters_total", "messages_*_total"),
    deny=("messages_failed_total",),
    include_observations=False,
    allowed_label_keys=("sink", "stream"),
)

# Destination tables by subject; the first match wins.
TABLE_ROUTES = (
    TableRoute("orders.>", "events_orders", "stream_sequence"),
    TableRoute("payments.>", "events_payments", "message_id"),
    TableRoute("tracks.*.position", "events_tracks", "stream_sequence"),
)
DEFAULT_TABLE_ROUTE = TableRoute(">", "events_other", "stream_sequence")

FAN_OUT_BATCH = 64
STALE_AFTER_S = 300
SKEW_TOLERANCE_S = 5

# Weighted round-robin lanes for ordering a fetched batch.
LANE_POLICY = LanePolicy(
    lanes=(
        Lane("urgent", ("flash", "immediate", "urgent"), 2),
        Lane("high", ("high",), 2),
        Lane("routine", ("routine", "normal", "medium"), 1),
        Lane("low", ("low", "deferred"), 1),
    ),
    default_lane="routine",
)
LANE_BATCH = 64

# Bodies of sensitive subjects are encrypted under the active encryption key.
ENCRYPTION_POLICY = EncryptionPolicy(
    rules=(EncryptionRule("orders.secret"), EncryptionRule("payments.>")),
    key_id="enc-2026-b",
)
SIGNING_KEY_ID = "sig-2026-a"

INGEST = IngestConfig(
    metadata=METADATA_POLICY,
    signatures=SIGNATURE_POLICY,
    size=SIZE_LIMITS,
    content=CONTENT_POLICY,
    custody=CustodyOptions(algorithm="sha256", key_id="custody-2026"),
    store_delay_seconds=STORE_DELAY_SECONDS,
)

# The same ingest into a restricted table: sensitive bodies are encrypted first, and the content gate sees to it.
ENCRYPTED_INGEST = replace(
    INGEST,
    encryption=ENCRYPTION_POLICY,
    content=ContentPolicy(CONTENT_POLICY.rules + tuple(ContentRule(r.pattern, require_encrypted=True) for r in ENCRYPTION_POLICY.rules)),
)

SPOOL_KEY_ID = "enc-2026-b"
SPOOL_LIMITS = SpoolLimits(max_records=None, max_bytes=None)

# Context and labels of messages that bring none, and what the handling gate allows.
HANDLING_POLICY = HandlingPolicy(
    context_rules=(("telemetry.>", '{"profile":"sensor"}'),),
    default_context='{"profile":"feed"}',
    label_rules=(("telemetry.>", None), ("payments.>", Labels(releasability=("team-a",)))),
    default_labels=Labels(),
    allowed_classifications=("public", "internal", "restricted"),
    allowed_releasability=("team-a",),
    allowed_caveats=("c-ops", "c-log"),
)
