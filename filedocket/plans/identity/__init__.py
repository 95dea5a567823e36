"""Entity resolution for files and senders that appear under multiple names."""
