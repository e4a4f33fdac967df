"""Run small Spark test jobs concurrently, since they spend most of their time waiting."""

from concurrent.futures import ThreadPoolExecutor


def precompute_concurrently(function, arguments):
    """Call `function` on each argument concurrently and return a result lookup function.

    An exception is raised only when its result is requested, so it does not fail other tests.
    """
    with ThreadPoolExecutor(4) as pool:
        futures = {argument: pool.submit(function, argument) for argument in arguments}
    return lambda argument: futures[argument].result()
