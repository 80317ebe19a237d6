"""The jobs. Each takes a session and the folder of landed tables, and returns its result as a DataFrame.

Jobs that store something also take an `output_dir`; without one they use a new working folder.
"""
