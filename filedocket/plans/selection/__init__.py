"""Select the files to load and publish them as manifests."""
