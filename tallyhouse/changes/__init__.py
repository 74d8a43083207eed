"""Batch processing of write requests.

Jobs are set-based but produce the same result as processing requests sequentially in
(requested_at, request_id) order. Each job evaluates a request once, then commits the table changes
and outcomes atomically. Rejected requests are recorded in ``request_outcomes`` with their reason.
Processing is idempotent: a request already in that table is never reapplied.
"""
