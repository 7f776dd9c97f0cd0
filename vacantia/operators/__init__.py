"""DataFrame -> DataFrame operators of the job-offer warehouse."""
