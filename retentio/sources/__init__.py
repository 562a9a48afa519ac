"""Source tables, worksheet exports, CSV snapshots and catalog publishing."""
