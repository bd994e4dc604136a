"""Identity resolution for people registered under multiple patient IDs.

These jobs read from bronze because document numbers and birthplaces are never propagated downstream. They use
every version of a record, since a previous number or name identifies a person as well as a current one.
"""
