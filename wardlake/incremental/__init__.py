"""Incremental processing: apply new deliveries to the stored tables without a full rebuild.

jobs:       entry points
increments: per-table delivery tracking and update ordering
merging:    merges of a delivery into silver and the patient dimension
restating:  incremental mart maintenance from fact table changes
"""
