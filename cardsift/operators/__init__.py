"""DataFrame transformations.

None reads or writes a warehouse table. Some run a job when they are called, to measure their input
or to store an intermediate result that they read more than once.
"""
