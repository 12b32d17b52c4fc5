"""DataFrame transformations that take no paths and do not depend on the current time.

Most are lazy. The few that reuse an intermediate result, or need its size, materialise it in the shared workspace.
"""
