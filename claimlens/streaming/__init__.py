"""Structured Streaming jobs over incoming claim, shipment and revision files.

Claims can arrive many months late and must still be included, so no job sets a watermark. Results
are independent of micro-batch boundaries, arrival order and restarts.
"""
