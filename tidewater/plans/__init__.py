"""Load jobs per feed and the analytics derived from their outputs.

* ``layout``   -- folder layout of a load target, history segments and audits;
* ``airport``  -- character validation, history, newest-row snapshot, analytics;
* ``airline``  -- required fields and key, replaced good/bad outputs, newest valid row;
* ``route``    -- placeholder scrub, accumulated history and published table;
* ``plane``    -- undated CSV conversion with ragged-line quarantine;
* ``runs``     -- batch arrivals, run status and per-column NULL profiles;
* ``contracts`` -- contract lines as a table;
* ``sqlparts`` -- shared fragments of the plain-SQL statements kept beside each job.
"""
