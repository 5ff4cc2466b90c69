"""Batch jobs. Each job reads its inputs, applies operators, writes its outputs and returns its result.

Jobs are called as ``job(spark, data, ...)``, where ``data`` is a directory of input tables or an
``Inputs`` instance. Jobs that write data accept an ``output`` directory, which defaults to a new
directory under the session's checkpoint directory.
"""
