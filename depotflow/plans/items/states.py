"""State codes used in job logic. All other codes are treated as opaque strings."""

RECEIVED = "RCV"
DELIVERED = "DLV"
