"""The store's jobs as Structured Streaming queries over folders of files.

Every query reads a folder as a file stream, keeps its progress in a
checkpoint folder, and can run with `trigger(availableNow=True)`: process
everything that has landed, then stop. A restart from the same checkpoint
resumes where the last run stopped.
"""
