"""Network topology: verify node identities, list routes, fan changes out.

The registry (``sync_nodes``) and the identity claims are one row per node
or per process; their size is bounded by the number of nodes, not by the
data, so they are broadcast.  The queue side is never shuffled for routing:
every routing decision is a map-side lookup.

Role rules:

* a hub (``S``) sends to every active branch (``C``);
* a branch sends to the active hub and web (``S``/``R``) rows whose hostname
  is its configured upstream (ignoring case and trailing spaces);
* a web consumer (``R``) sends nothing; the hub keeps changes addressed to
  it and the web publisher drains them (``local``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayspark.operators.dims import small
from relayspark.functions.keys import host_key, host_key_loose

OUTCOMES = ("forwarded", "held", "unrouted", "local")


def _active(nodes: DataFrame) -> DataFrame:
    return nodes.filter(F.col("active") == "1")


def senders(claims: DataFrame, nodes: DataFrame) -> DataFrame:
    """Controller claims whose code is an active registry node of the same role."""
    act = small(_active(nodes).select("code", F.col("role").alias("_role")))
    return (
        claims.filter(F.col("profile") == "controller")
        .join(act, "code")
        .filter(F.col("role") == F.col("_role"))
        .select(F.col("code").alias("sender"), "role", "upstream_hostname")
    )


def build_routes(claims: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per (sender, peer) with the peer's role and reachability."""
    snd = senders(claims, nodes)
    peers = small(_active(nodes).select(
        F.col("code").alias("peer"), F.col("role").alias("peer_role"),
        F.col("hostname").alias("peer_host"), "reachable",
    ))
    # A hub sends to every active branch: an equi-join on the role it serves.
    hub_peers = snd.filter(F.col("role") == "S").withColumn("_serves", F.lit("C")).join(
        peers, F.col("_serves") == F.col("peer_role")).drop("_serves")
    branch_peers = snd.filter(F.col("role") == "C").join(
        peers.filter(F.col("peer_role").isin("S", "R")),
        host_key_loose(F.col("upstream_hostname")) == host_key_loose(F.col("peer_host")),
    )
    return (
        hub_peers.unionByName(branch_peers)
        .filter(F.col("sender") != F.col("peer"))
        .select("sender", "peer", "peer_role", "reachable")
        .dropDuplicates(["sender", "peer"])
    )


def _route_outcome(sender: Column, sender_role: Column, dest_role_active: Column,
                   is_route: Column, reachable: Column) -> Column:
    local = (F.col("destination") == sender) | (
        F.coalesce(sender_role == "S", F.lit(False)) & F.coalesce(dest_role_active == "R", F.lit(False))
    )
    return (
        F.when(local, F.lit("local"))
        .when(is_route & F.coalesce(reachable, F.lit(False)), F.lit("forwarded"))
        .when(is_route, F.lit("held"))
        .otherwise(F.lit("unrouted"))
    )


def route_changes(changes: DataFrame, routes: DataFrame, nodes: DataFrame,
                  sender: str | None = None, reachable_override: bool | None = None) -> DataFrame:
    """Label each change ``local``, ``forwarded``, ``held`` or ``unrouted``.

    The sender of a change is its ``source`` unless ``sender`` names the
    node whose queue is being drained.  ``reachable_override`` replaces the
    registry's reachability (``True`` after an outage is over).
    """
    roles = small(nodes.select(F.col("code").alias("_node"), F.col("role").alias("_sender_role")))
    dest_roles = small(_active(nodes).select(F.col("code").alias("destination"),
                                                   F.col("role").alias("_dest_role")))
    r = routes.select(F.col("sender").alias("_rs"), F.col("peer").alias("_rp"), F.col("reachable").alias("_reach"))
    if reachable_override is not None:
        r = r.withColumn("_reach", F.lit(reachable_override))
    sender_col = F.lit(sender) if sender is not None else F.col("source")
    df = changes.withColumn("_sender", sender_col)
    df = df.join(roles, F.col("_sender") == F.col("_node"), "left").drop("_node")
    df = df.join(dest_roles, "destination", "left")
    df = df.join(small(r), (F.col("_sender") == F.col("_rs")) & (F.col("destination") == F.col("_rp")), "left")
    outcome = _route_outcome(F.col("_sender"), F.col("_sender_role"), F.col("_dest_role"),
                             F.col("_rp").isNotNull(), F.col("_reach"))
    return df.withColumn("outcome", outcome).drop("_sender", "_sender_role", "_dest_role", "_rs", "_rp", "_reach")


STATUSES = ("verified", "unknown_node", "no_hostname", "hostname_mismatch", "no_upstream")


def verify_nodes(claims: DataFrame, nodes: DataFrame) -> DataFrame:
    """Status of every identity claim, by the rules of the claiming process.

    Checks in order, first failure wins: ``unknown_node`` (no active row with
    the code, and the role for controller and inbound claims),
    ``no_hostname``, ``hostname_mismatch`` (controller compares the
    upper-cased claim, others compare exactly), ``no_upstream`` (controller:
    an active hub with the upstream code and exact hostname; publisher: when
    an upstream code is given, an active web row with it and the hostname
    ignoring case).  Otherwise ``verified``.
    """
    act = _active(nodes)
    local = small(act.select(F.col("code").alias("_lcode"), F.col("role").alias("_lrole"),
                                   F.col("hostname").alias("_lhost")))
    up = small(act.select(F.col("code").alias("_ucode"), F.col("role").alias("_urole"),
                                F.col("hostname").alias("_uhost")))
    profile = F.col("profile")
    role_bound = profile.isin("controller", "inbound")
    df = claims.join(
        local,
        (F.col("code") == F.col("_lcode")) & (~role_bound | (F.col("role") == F.col("_lrole"))),
        "left",
    )
    ctrl_up = (F.col("_ucode") == F.col("upstream_code")) & (F.col("_urole") == "S") & (
        F.col("_uhost") == F.col("upstream_hostname"))
    pub_up = (F.col("_ucode") == F.col("upstream_code")) & (F.col("_urole") == "R") & (
        host_key(F.col("_uhost")) == host_key(F.col("upstream_hostname")))
    df = df.join(up, ((profile == "controller") & ctrl_up) | ((profile == "publisher") & pub_up), "left")
    host_ok = F.when(profile == "controller", F.col("_lhost") == host_key(F.col("hostname"))).otherwise(
        F.col("_lhost") == F.col("hostname"))
    upstream_ok = (
        F.when(profile == "controller", F.col("_ucode").isNotNull())
        .when(profile == "publisher", F.col("upstream_code").isNull() | F.col("_ucode").isNotNull())
        .otherwise(F.lit(True))
    )
    status = (
        F.when(F.col("_lcode").isNull(), "unknown_node")
        .when(F.col("_lhost").isNull(), "no_hostname")
        .when(~F.coalesce(host_ok, F.lit(False)), "hostname_mismatch")
        .when(~upstream_ok, "no_upstream")
        .otherwise("verified")
    )
    # Registry codes are unique, so each claim meets at most one local and one
    # upstream row: the result has one row per claim without a shuffle.
    return df.withColumn("status", status).select("claim_id", "profile", "code", "status")
