SELECT stream_title, viewers FROM streams WHERE status = 'Active'
